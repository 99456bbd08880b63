"""Location queries: listing enrichment with places and incomes, and spatial rent analysis by grid cell."""

from pyspark.sql import DataFrame, SparkSession

from rentframe.plans import location
from rentframe.plans.place_names import resolve_places
from rentframe.plans.rental import (
    CITY,
    COORDINATES,
    NEIGHBORHOOD,
    PRICE,
    ROW_ID,
    SURFACE,
    YEAR,
    ZONE,
)
from rentframe.queries.inputs import clean_table, materialize_clean_table
from rentframe.sources.tables import read_table


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw ad's nearest rail or metro station and its distance, or null without valid coordinates."""
    ads = read_table(spark, data_dir, "listings")
    stations = location.nearest_stations(ads, read_table(spark, data_dir, "places"))
    return stations.join(ads).select(ROW_ID, "place_id", "kind", "distance_m")


def nearby_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transport stops and services within 1 km of each raw ad. Counts are null without valid coordinates."""
    ads = read_table(spark, data_dir, "listings")
    nearby = location.nearby_places(ads, read_table(spark, data_dir, "places"))
    return nearby.join(ads).select(ROW_ID, *location.COUNTED_KINDS)


def income_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest household income for each raw ad's neighborhood, matching across spelling variants."""
    ads = read_table(spark, data_dir, "listings")
    incomes = location.neighborhood_incomes(
        ads, read_table(spark, data_dir, "neighborhood_incomes")
    )
    return incomes.join(ads).select(ROW_ID, "record_id", "survey_year", "mean_income")


def resolve_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each cleaned ad's city and neighborhood to canonical names, falling back to those of its grid cell."""
    ads = materialize_clean_table(
        spark, data_dir, ROW_ID, "id_grid", CITY, NEIGHBORHOOD
    )
    return resolve_places(ads).select(ROW_ID, "city", "neighborhood", "method")


def price_by_station_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rent per square metre by zone and distance to the nearest station."""
    ads = materialize_clean_table(spark, data_dir, PRICE, SURFACE, ZONE, *COORDINATES)
    stations = location.nearest_stations(ads, read_table(spark, data_dir, "places"))
    return location.price_by_station_distance(ads, stations)


def smoothed_cell_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth prices by averaging log rent over the square kilometre around each grid cell."""
    ads = clean_table(spark, data_dir, PRICE, "id_grid")
    return location.smoothed_cell_prices(ads, read_table(spark, data_dir, "grid_cells"))


def spatial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial autocorrelation of rents per year, as Moran's I over adjacent grid cells."""
    cells = read_table(spark, data_dir, "grid_cells")
    return location.spatial_autocorrelation(
        clean_table(spark, data_dir, PRICE, YEAR, "id_grid"), cells
    )


def expensive_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of grid cells whose median rent exceeds the overall median."""
    ads = materialize_clean_table(spark, data_dir, PRICE, "id_grid")
    return location.expensive_areas(ads, read_table(spark, data_dir, "grid_cells"))
