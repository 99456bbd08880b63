"""Location enrichment (stations, nearby places, neighborhood income) and spatial analysis of rents.

Each enrichment is computed once per distinct point or place name and returned as a `Lookup`, which joins
it to the raw or clean ads without dropping or duplicating rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentframe.functions.numbers import percent_change, is_positive
from rentframe.functions.text import normalize_name
from rentframe.operators import grid
from rentframe.operators.joins import Lookup, join_as_of
from rentframe.operators.proximity import POINT, count_sites_within, nearest_site
from rentframe.operators.quantiles import GroupedValues
from rentframe.plans.cleaning import filter_priced
from rentframe.plans.market import price_per_m2
from rentframe.plans.rental import (
    CITY,
    NEIGHBORHOOD,
    PLACE_LABELS,
    PRICE,
    SURFACE,
    YEAR,
    ZONE,
)
from rentframe.sources.workspace import checkpoint

STATION_KINDS = ("rail_station", "metro_station")
COUNTED_KINDS = {
    "n_stations": STATION_KINDS,
    "n_bus_stops": ("bus_stop",),
    "n_schools": ("school",),
    "n_parks": ("park",),
    "n_hospitals": ("hospital",),
    "n_malls": ("mall",),
}
WALKING_DISTANCE_M = 1_000
DISTANCE_BANDS_M = (0, 250, 500, 1_000, 2_000)

# A radius of two 200 m cells gives a 5x5 window covering one square kilometre.
SMOOTHING_RADIUS_CELLS = 2


def nearest_stations(ads: DataFrame, places: DataFrame) -> Lookup:
    """Return the `place_id`, `kind` and `distance_m` of the nearest rail or metro station for each ad location."""
    stations = places.where(F.col("kind").isin(*STATION_KINDS)).select(
        "place_id", "kind", *POINT
    )
    return Lookup(nearest_site(ads, stations, "place_id"), POINT)


def nearby_places(
    ads: DataFrame, places: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> Lookup:
    """Count the places of each kind within `radius_m` of each ad location. Duplicate places count once."""
    kind_filters = {
        name: F.col("kind").isin(*kinds) for name, kinds in COUNTED_KINDS.items()
    }
    return Lookup(
        count_sites_within(
            ads, places.select("kind", *POINT).distinct(), radius_m, kind_filters
        ),
        POINT,
    )


def neighborhood_incomes(ads: DataFrame, incomes: DataFrame) -> Lookup:
    """Return the latest income record for each ad's neighborhood as of the ad's year.

    Name matching ignores case, padding and accents. Within a survey year, the latest revision is used.
    """
    join_keys = ["city_key", "neighborhood_key"]

    def with_join_keys(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns(
            {
                key: normalize_name(F.col(name))
                for key, name in zip(join_keys, columns, strict=True)
            }
        )

    ad_places = with_join_keys(
        ads.select(CITY, NEIGHBORHOOD, YEAR).dropna().distinct(), CITY, NEIGHBORHOOD
    )
    keyed_incomes = with_join_keys(
        incomes.dropna(subset=["mean_income"]), "city_name", "neighborhood_name"
    )
    income_records = keyed_incomes.select(
        *join_keys, "record_id", "survey_year", "mean_income"
    )
    matched = join_as_of(
        ad_places, income_records, join_keys, YEAR, ["survey_year", "record_id"]
    )
    return Lookup(
        matched.where("record_id IS NOT NULL").drop(*join_keys),
        [CITY, NEIGHBORHOOD, YEAR],
    )


def price_by_station_distance(clean_ads: DataFrame, stations: Lookup) -> DataFrame:
    """Compare the median rent per square metre in each zone and station distance band with the zone median."""
    ads = stations.join(
        filter_priced(clean_ads, ZONE).where(is_positive(SURFACE)), "inner"
    ).withColumnsRenamed(PLACE_LABELS)
    band = F.greatest(
        *[F.when(F.col("distance_m") >= start, start) for start in DISTANCE_BANDS_M]
    )
    # Emit each ad twice: once for its band and once with a null band for the zone-level rollup.
    banded = ads.withColumn("band_from_m", F.explode(F.array(band, F.lit(None))))
    zone_median = F.max(F.expr("IF(band_from_m IS NULL, median_price_m2, NULL)")).over(
        Window.partitionBy("zone_name")
    )
    return (
        GroupedValues.of(banded, ["zone_name", "band_from_m"], price_per_m2())
        .medians("median_price_m2")
        .withColumn("impact_pct", percent_change(F.col("median_price_m2"), zone_median))
        .where("band_from_m IS NOT NULL")
    )


def smoothed_cell_prices(
    clean_ads: DataFrame, cells: DataFrame, radius_cells: int = SMOOTHING_RADIUS_CELLS
) -> DataFrame:
    """Compute the mean log rent of the ads in the window around each cell, including cells without ads."""
    smoothed = grid.smooth_over_cells(
        filter_priced(clean_ads), cells, F.log1p(PRICE), radius_cells
    )
    return smoothed.withColumnRenamed("mean", "mean_log_price")


def spatial_autocorrelation(clean_ads: DataFrame, cells: DataFrame) -> DataFrame:
    """Compute Moran's I of the mean log rent per cell for each year."""
    return grid.morans_i(filter_priced(clean_ads), cells, F.log1p(PRICE), [YEAR])


def expensive_areas(clean_ads: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cells whose median rent exceeds that of all ads on the grid, labeled by connected component."""
    cell_lookup = Lookup(
        cells.select(grid.CELL_ID_COLUMN, *grid.POSITION_COLUMNS), [grid.CELL_ID_COLUMN]
    )
    ads = cell_lookup.join(filter_priced(clean_ads), "left_semi")
    # Emit each ad twice: once for its cell and once with a null cell ID for the grid-level rollup.
    exploded = ads.withColumn(
        grid.CELL_ID_COLUMN, F.explode(F.array(grid.CELL_ID_COLUMN, F.lit(None)))
    )
    medians = checkpoint(
        GroupedValues.of(exploded, [grid.CELL_ID_COLUMN], F.col(PRICE))
        .medians("median_price")
        .drop("n")
    )
    overall_median = (
        medians.where(F.isnull(grid.CELL_ID_COLUMN)).select("median_price").scalar()
    )
    expensive_cells = cell_lookup.join(
        medians.where(F.col("median_price") > overall_median), "inner"
    )
    return grid.connected_areas(expensive_cells).drop(*grid.POSITION_COLUMNS)
