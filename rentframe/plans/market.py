"""Market reports built from the clean table: amenities, neighborhoods, trends and forecasts.

Place names are compared exactly, and all medians are exact. A median takes two scans, so pass a materialized table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentframe.functions.numbers import indicator, percent_change, is_positive
from rentframe.models.clustering import with_clusters
from rentframe.operators.impact import bundle_medians, flag_gaps
from rentframe.operators.joins import Lookup
from rentframe.operators.ordering import with_position
from rentframe.operators.quantiles import GroupedValues
from rentframe.plans.cleaning import filter_priced
from rentframe.plans.rental import (
    CITY,
    CLEAN_FLAGS,
    MONTH,
    NEIGHBORHOOD,
    PLACE_LABELS,
    PRICE,
    SURFACE,
    YEAR,
    ZONE,
)
from rentframe.sources.tables import write_table

BUNDLE_AMENITIES = ("aireac", "amoblado", "gimnasio", "pileta", "seguridad")

# Training period for trends and clusters. Forecasts cover the following year.
FIRST_YEAR, LAST_YEAR = 2021, 2022

_PLACE_KEYS = ["city", "neighborhood"]


def price_per_m2() -> Column:
    """Return an ad's rent per square metre of total surface area."""
    return F.try_divide(PRICE, SURFACE)


def amenity_gap_by_zone(clean_ads: DataFrame) -> DataFrame:
    """Compare the median rent with and without each amenity, per zone. Null flags are excluded from both groups."""
    return flag_gaps(
        _priced_ads_with_place_labels(clean_ads, ZONE),
        CLEAN_FLAGS,
        PRICE,
        ["zone_name"],
    )


def amenity_bundle_prices(
    clean_ads: DataFrame, amenities: tuple[str, ...] = BUNDLE_AMENITIES
) -> DataFrame:
    """Compute the median rent per neighborhood and amenity combination, over ads with at least those amenities."""
    bundles = bundle_medians(
        _priced_ads_with_place_labels(clean_ads, CITY, NEIGHBORHOOD),
        amenities,
        PRICE,
        _PLACE_KEYS,
    )
    return bundles.withColumnRenamed("median", "median_price")


def neighborhood_price_ranking(clean_ads: DataFrame, min_ads: int = 10) -> DataFrame:
    """Rank neighborhoods with at least `min_ads` ads within each zone by descending median rent per square metre."""
    group_keys = ["zone_name", *_PLACE_KEYS]
    ads = _priced_ads_with_place_labels(clean_ads, ZONE, CITY, NEIGHBORHOOD).where(
        is_positive(SURFACE)
    )
    measures = {"median_price": F.col(PRICE), "median_price_m2": price_per_m2()}
    medians = (
        GroupedValues.of_columns(
            ads.withColumns(measures), list(measures), by=group_keys
        )
        .medians(at_least=min_ads)
        .groupBy(*group_keys, "n")
        .agg(
            *[
                F.max(F.when(F.col("column_name") == name, F.col("median"))).alias(name)
                for name in measures
            ]
        )
    )
    ranked = with_position(
        medians, ["zone_name"], [F.desc("median_price_m2"), *map(F.col, _PLACE_KEYS)]
    )
    return ranked.withColumn("position", F.col("position").cast("int"))


def monthly_price_trend(clean_ads: DataFrame) -> DataFrame:
    """Compute the median rent per zone and month, with month-over-month and year-over-year changes.

    A change is null if the comparison month has no ads; missing months are not filled.
    """
    month_window = Window.partitionBy("zone_name").orderBy(
        F.col(YEAR).cast("bigint") * 12 + F.col(MONTH)
    )

    def percent_change_over(months: int) -> Column:
        previous_price = F.max("median_price").over(
            month_window.rangeBetween(-months, -months)
        )
        return percent_change(F.col("median_price"), previous_price)

    prices = GroupedValues.of(
        _priced_ads_with_place_labels(clean_ads, ZONE, YEAR, MONTH),
        ["zone_name", YEAR, MONTH],
        F.col(PRICE),
    )
    changes = {
        "month_change_pct": percent_change_over(1),
        "year_change_pct": percent_change_over(12),
    }
    return prices.medians("median_price").withColumns(changes)


def price_forecast(
    clean_ads: DataFrame, min_ads: int = 5, min_months: int = 12
) -> DataFrame:
    """Forecast each city's median rent for the next year from the linear trend of its monthly median log rent."""
    return _explode_forecast_months(
        _fit_city_trends(clean_ads, min_ads, min_months)
    ).selectExpr(
        "city",
        "forecast_month",
        "int(n_months) AS n_months",
        "expm1(intercept + slope * t) AS predicted_price",
        "100 * expm1(12 * slope) AS yearly_change_pct",
    )


def rent_cap_impact(
    clean_ads: DataFrame,
    caps_pct: tuple[float, ...] = (0.0, 2.0, 5.0),
    min_ads: int = 5,
    min_months: int = 12,
) -> DataFrame:
    """Compare `price_forecast` with the rent forecast under each cap on real annual growth.

    Both start from the fitted value for the last observed month. `is_binding` is true if the trend exceeds the cap.
    """
    return (
        _explode_forecast_months(_fit_city_trends(clean_ads, min_ads, min_months))
        .withColumn("cap_pct", F.explode(F.lit([float(cap) for cap in caps_pct])))
        .withColumn("excess", F.expr("greatest(slope - log1p(cap_pct / 100) / 12, 0)"))
        .selectExpr(
            "city",
            "forecast_month",
            "cap_pct",
            "excess > 0 AS is_binding",
            "expm1(intercept + slope * t) AS free_price",
            "expm1(intercept + slope * t - excess * month(forecast_month)) AS capped_price",
        )
        .withColumn(
            "saving_pct", F.expr("100 * (1 - try_divide(capped_price, free_price))")
        )
    )


def neighborhood_clusters(
    clean_ads: DataFrame, n_clusters: int = 4, min_ads: int = 3
) -> DataFrame:
    """Cluster neighborhoods by their median log rent per square metre in each half-year (`h1`, `h2`, ...).

    Only neighborhoods with at least `min_ads` ads in every half-year are included. Cluster 1 is the cheapest.
    """
    ads = _filter_valid_year_and_surface(clean_ads).withColumn(
        "half", F.ceil(_month_number() / 6)
    )
    pivot_exprs = {
        name: F.max(F.when(F.col("half") == half, F.col("median")))
        for half, name in _half_years().items()
    }
    price_series = (
        GroupedValues.of(ads, [*_PLACE_KEYS, "half"], F.log(price_per_m2()))
        .medians(at_least=min_ads)
        .groupBy(_PLACE_KEYS)
        .agg(*[median.alias(name) for name, median in pivot_exprs.items()])
    )
    return with_clusters(price_series.dropna(), list(pivot_exprs), n_clusters)


def cluster_profiles(clean_ads: DataFrame, members: DataFrame) -> DataFrame:
    """Summarize the `neighborhood_clusters`: size, mean price series, median surface area and amenity shares."""
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("n_neighborhoods"),
        *[F.avg(name).alias(name) for name in _half_years().values()],
    )
    ads = Lookup(members.select(*_PLACE_KEYS, "cluster"), _PLACE_KEYS).join(
        _filter_valid_year_and_surface(clean_ads), "inner"
    )
    shares = ads.groupBy("cluster").agg(
        *[F.avg(indicator(name)).alias(f"{name}_share") for name in CLEAN_FLAGS]
    )
    surfaces = GroupedValues.of(ads, ["cluster"], F.col(SURFACE)).medians(
        "median_surface"
    )
    return cluster_stats.join(surfaces.withColumnRenamed("n", "n_ads"), "cluster").join(
        shares, "cluster"
    )


def write_clusters(
    clean_ads: DataFrame, output_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Write the `members` and `profiles` tables for the `neighborhood_clusters`, and return the members."""
    members = write_table(
        neighborhood_clusters(clean_ads, n_clusters), f"{output_dir}/members"
    )
    write_table(cluster_profiles(clean_ads, members), f"{output_dir}/profiles")
    return members


def _priced_ads_with_place_labels(
    clean_ads: DataFrame, *required_columns: str
) -> DataFrame:
    return filter_priced(clean_ads, *required_columns).withColumnsRenamed(PLACE_LABELS)


def _filter_valid_year_and_surface(clean_ads: DataFrame) -> DataFrame:
    ads = _priced_ads_with_place_labels(clean_ads, MONTH, CITY, NEIGHBORHOOD)
    return ads.where(is_positive(SURFACE) & F.col(YEAR).between(FIRST_YEAR, LAST_YEAR))


def _month_number() -> Column:
    """Return the month index, starting at 1 in January of `FIRST_YEAR`."""
    return (F.col(YEAR) - FIRST_YEAR) * 12 + F.col(MONTH)


def _half_years() -> dict[int, str]:
    return {half: f"h{half}" for half in range(1, 2 * (LAST_YEAR - FIRST_YEAR + 1) + 1)}


def _fit_city_trends(clean_ads: DataFrame, min_ads: int, min_months: int) -> DataFrame:
    """Fit a least-squares line to each city's monthly median log rent, weighting all months equally."""
    ads = _priced_ads_with_place_labels(clean_ads, MONTH, CITY).where(
        F.col(YEAR).between(FIRST_YEAR, LAST_YEAR)
    )
    return (
        GroupedValues.of(
            ads.withColumn("t", _month_number()), ["city", "t"], F.log1p(PRICE)
        )
        .medians(at_least=min_ads)
        .groupBy("city")
        .agg(
            F.count("*").alias("n_months"),
            F.regr_slope("median", "t").alias("slope"),
            F.regr_intercept("median", "t").alias("intercept"),
        )
        .where(F.col("n_months") >= min_months)
    )


def _explode_forecast_months(trends: DataFrame) -> DataFrame:
    month = F.col("month")
    return trends.withColumn("month", F.expr("explode(sequence(1, 12))")).withColumns(
        {
            "forecast_month": F.make_date(F.lit(LAST_YEAR + 1), month, F.lit(1)),
            "t": month + 12 * (LAST_YEAR + 1 - FIRST_YEAR),
        }
    )
