"""Exploratory analysis queries: distributions, correlations, price impacts and the price map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.operators import association, categories, distributions
from rentframe.operators.preprocessing import log_transform
from rentframe.operators.quantiles import GroupedValues
from rentframe.plans import rental
from rentframe.plans.analysis import (
    CHART_CATEGORIES,
    IMPACT_CATEGORIES,
    MAP_SAMPLE_SIZE,
    Analysis,
    analyse_csv,
)
from rentframe.plans.cleaning import clean_ads, write_clean_csv
from rentframe.plans.rental import NUMERIC_FEATURES, PRICE, RAW_FLAGS
from rentframe.queries.inputs import clean_table, materialize_clean_table
from rentframe.sources.tables import read_table
from rentframe.sources.workspace import new_shared_path, staged

HISTOGRAM_BINS = 30

_BOX_COLUMNS = (rental.SURFACE, rental.BUILT_SURFACE, *rental.COUNTS, rental.AGE, PRICE)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the materialized clean table, write one table per chart, and return the row counts."""
    return Analysis(materialize_clean_table(spark, data_dir)).write_report(
        new_shared_path(spark, "analysis_report")
    )


def analyse_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned export to CSV, analyse only those files, and return the per-column results."""
    output_dir = new_shared_path(spark, "csv_analysis")
    write_clean_csv(
        read_table(spark, data_dir, "export_lines"),
        f"{output_dir}/clean",
        f"{output_dir}/quarantine",
    )
    return analyse_csv(spark, f"{output_dir}/clean", f"{output_dir}/report")


def describe_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every column of the clean table, treating flags as categorical."""
    return Analysis(materialize_clean_table(spark, data_dir)).describe_clean()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the untransformed numeric features and rent."""
    return Analysis(
        clean_table(spark, data_dir, *NUMERIC_FEATURES, PRICE)
    ).correlation_matrix()


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations after log transformation, capping and scaling."""
    return _build_analysis(spark, data_dir, *rental.MEASURES).feature_correlation()


def price_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the original, clipped and log-transformed rent, with automatic binning."""
    return _build_analysis(spark, data_dir).price_histograms()


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the original, clipped and preprocessed numeric features."""
    return _build_analysis(spark, data_dir, *NUMERIC_FEATURES).feature_histograms()


def feature_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves to overlay on the feature histograms."""
    return _build_analysis(spark, data_dir, *NUMERIC_FEATURES).feature_density_curves()


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-bin histograms of the log-transformed surface areas and age to show the outliers left to cap."""
    columns = [rental.SURFACE, rental.BUILT_SURFACE, rental.AGE]
    transformed = log_transform(
        materialize_clean_table(spark, data_dir, *columns), columns
    )
    return distributions.histogram(
        GroupedValues.of_columns(transformed, columns), HISTOGRAM_BINS
    )


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves to overlay on the rent histograms."""
    return _build_analysis(spark, data_dir).density_curve()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the numeric features and rent."""
    return distributions.box_stats(_box_values(spark, data_dir))


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond the `box_stats` whiskers, with their frequencies."""
    return distributions.box_outliers(_box_values(spark, data_dir))


def flag_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of log rent by flag value (true, false or null) for each of the 20 amenities."""
    ads = staged(
        log_transform(_clean_first_pass(spark, data_dir, PRICE, *RAW_FLAGS), [PRICE])
    )
    return distributions.box_stats(
        distributions.group_by_flag_state(ads, RAW_FLAGS, F.col(PRICE))
    )


def flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between the 20 amenity flags to find candidates for merging."""
    return association.flag_agreement(
        _clean_first_pass(spark, data_dir, *RAW_FLAGS), RAW_FLAGS
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the categorical features: the 15 most frequent values and a bucket for the rest."""
    return _build_analysis(spark, data_dir, *CHART_CATEGORIES).top_categories()


def category_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values of five columns in display order: numeric if all are numbers, otherwise by frequency."""
    columns = [rental.ROOMS, rental.AGE, "areacine", rental.CITY, rental.NEIGHBORHOOD]
    return categories.category_order(read_table(spark, data_dir, "listings"), columns)


def flag_median_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank amenities by the difference between the median log rent of ads that have them and the overall median."""
    return _build_analysis(spark, data_dir, *rental.AMENITIES).flag_median_impact()


def category_median_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the median log rent for each value of eight categorical features with the overall median."""
    return _build_analysis(spark, data_dir, *IMPACT_CATEGORIES).category_median_impact()


def geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price map points: each ad's coordinates and clipped log rent."""
    return _build_analysis(
        spark, data_dir, rental.ROW_ID, *rental.COORDINATES
    ).geo_points()


def sampled_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of the price map points, small enough to plot."""
    return _build_analysis(
        spark, data_dir, rental.ROW_ID, *rental.COORDINATES
    ).price_map(MAP_SAMPLE_SIZE)


def geo_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the price map to a table of bounded size: ad count and mean clipped log rent per cell centre."""
    return _build_analysis(spark, data_dir, *rental.COORDINATES).geo_cells()


def _build_analysis(spark: SparkSession, data_dir: str, *names: str) -> Analysis:
    """Build an `Analysis` of the rent and the named columns of the clean table."""
    return Analysis(materialize_clean_table(spark, data_dir, PRICE, *names))


def _box_values(spark: SparkSession, data_dir: str) -> GroupedValues:
    return GroupedValues.of_columns(
        materialize_clean_table(spark, data_dir, *_BOX_COLUMNS), _BOX_COLUMNS
    )


def _clean_first_pass(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return clean_ads(
        read_table(spark, data_dir, "listings"), rental.FIRST_PASS_CLEANING, names=names
    )
