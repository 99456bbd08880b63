"""Fast approximate statistics with stated error bounds, for initial profiling of very large exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.operators import distributions, sketches
from rentframe.operators.preprocessing import log_transform
from rentframe.operators.quantiles import GroupedValues
from rentframe.plans import rental
from rentframe.plans.cleaning import filter_priced
from rentframe.plans.rental import CITY, NEIGHBORHOOD, PRICE, ZONE
from rentframe.queries.inputs import materialize_clean_table
from rentframe.sources.tables import read_table


def approx_cap_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate capping bounds and medians of the raw surface areas, counts and rent, within 0.1% rank error."""
    columns = [rental.SURFACE, rental.BUILT_SURFACE, *rental.COUNTS, PRICE]
    return sketches.approx_quantiles(
        read_table(spark, data_dir, "listings"), columns, [1, 5, 50, 95, 99]
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column and the number of distinct ads, to within a few percent."""
    return sketches.approx_distinct_counts(
        read_table(spark, data_dir, "listings").drop(rental.ROW_ID)
    )


def approx_top_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells, cities and neighborhood names that appear in at least 1% of ads."""
    return sketches.frequent_values(
        read_table(spark, data_dir, "listings"), ["id_grid", CITY, NEIGHBORHOOD]
    )


def approx_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for the four log-transformed columns, to within 1% of their peak density."""
    columns = rental.PREPROCESSING.log
    transformed = log_transform(
        materialize_clean_table(spark, data_dir, *columns), columns
    )
    return distributions.approx_density_curve(
        GroupedValues.of_columns(transformed, columns)
    )


def approx_price_quartile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rent quartiles overall and per cell, city and zone, within 1% rank error."""
    levels = {
        "cell": F.col("id_grid"),
        "city": F.col(CITY),
        "zone": F.col(ZONE),
        "all": F.lit("all"),
    }
    return sketches.approx_quartile_rollup(
        filter_priced(read_table(spark, data_dir, "listings")), PRICE, levels
    )
