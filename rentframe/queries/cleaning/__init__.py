"""Cleaning queries: the full pipeline, data quality audits and individual cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from rentframe.operators import cleaning
from rentframe.operators.cleaning import CleaningSettings
from rentframe.operators.validity import RuleValidator
from rentframe.plans.cleaning import write_clean_table
from rentframe.plans.rental import (
    AGE,
    BUILT_SURFACE,
    CLEANING,
    COUNTS,
    ELAPSED_MONTHS,
    FIRST_PASS_CLEANING,
    FUNCTION_ROOM,
    LUXURY,
    MONTH,
    RAW_FLAGS,
    ROW_ID,
    SURFACE,
)
from rentframe.queries.inputs import distinct_ads
from rentframe.sources.tables import read_table, write_table
from rentframe.sources.workspace import new_shared_path

# Columns checked by the validation rules.
_VALIDATED_COLUMNS = (SURFACE, BUILT_SURFACE, *COUNTS)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table: deduplicate, normalize flags, parse age and month, and set invalid values to null."""
    return write_clean_table(
        read_table(spark, data_dir, "listings"),
        new_shared_path(spark, "clean_listings"),
    )


def clean_first_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table using the first-pass settings, which keep all 20 amenity flags."""
    raw_ads = read_table(spark, data_dir, "listings")
    return write_clean_table(
        raw_ads, new_shared_path(spark, "clean_first_pass"), FIRST_PASS_CLEANING
    )


def clean_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the holdout set with the same steps as the development set, but without deduplication."""
    return cleaning.clean(read_table(spark, data_dir, "holdout_listings"), CLEANING)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw ads, keeping the first occurrence of each row."""
    return distinct_ads(spark, data_dir)


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that each validation rule sets to null."""
    return RuleValidator(
        distinct_ads(spark, data_dir, *_VALIDATED_COLUMNS), CLEANING.validity_rules()
    ).counts()


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every value that a validation rule sets to null, so it can be traced and fixed at the source."""
    violations = RuleValidator(
        distinct_ads(spark, data_dir, ROW_ID, *_VALIDATED_COLUMNS),
        CLEANING.validity_rules(),
    ).violations(ROW_ID)
    return write_table(violations, new_shared_path(spark, "rule_violations"))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that cleaning cannot parse and sets to null."""
    return cleaning.find_unparseable_values(
        read_table(spark, data_dir, "listings"), FIRST_PASS_CLEANING, ROW_ID
    )


def normalize_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the 20 amenity flags of each raw ad to booleans."""
    return _run_cleaning_step(
        spark, data_dir, CleaningSettings(flags=RAW_FLAGS), *RAW_FLAGS
    )


def merge_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the two function room flags of each raw ad into one, which is null if unknown."""
    settings = CleaningSettings(flags=FUNCTION_ROOM.inputs, merge=FUNCTION_ROOM)
    return _run_cleaning_step(spark, data_dir, settings, FUNCTION_ROOM.name)


def any_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the luxury amenity flags of each raw ad, plus a flag for whether any of them is true."""
    flags = _run_cleaning_step(
        spark, data_dir, CleaningSettings(flags=LUXURY.inputs), *LUXURY.inputs
    )
    return cleaning.add_any_flag(flags, LUXURY)


def parse_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the building age of each raw ad into a number of years."""
    return _run_cleaning_step(spark, data_dir, CleaningSettings(age=AGE), AGE)


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the months since the start of 2021 and the month of year from each raw ad's listing date."""
    return _run_cleaning_step(
        spark, data_dir, CleaningSettings(dates=CLEANING.dates), ELAPSED_MONTHS, MONTH
    )


def null_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the garage and bathroom counts of each raw ad, with negative values set to null."""
    return _run_cleaning_step(
        spark,
        data_dir,
        CleaningSettings(non_negative=CLEANING.non_negative),
        *CLEANING.non_negative
    )


def null_zero_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surface areas of each raw ad, with zeros set to null."""
    columns = CLEANING.non_zero_surfaces
    return _run_cleaning_step(
        spark, data_dir, CleaningSettings(non_zero_surfaces=columns), *columns
    )


def null_zero_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room count of each raw ad, with zeros set to null."""
    columns = CLEANING.non_zero_rooms
    return _run_cleaning_step(
        spark, data_dir, CleaningSettings(non_zero_rooms=columns), *columns
    )


def room_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bedroom and room counts of each raw ad, setting bedrooms to null where they exceed rooms."""
    column_pair = CLEANING.rooms
    return _run_cleaning_step(
        spark,
        data_dir,
        CleaningSettings(rooms=column_pair),
        column_pair.part,
        column_pair.total,
    )


def surface_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the built and total area of each raw ad, setting the built area to null where it exceeds the total."""
    column_pair = CLEANING.surfaces
    return _run_cleaning_step(
        spark,
        data_dir,
        CleaningSettings(surfaces=column_pair),
        column_pair.part,
        column_pair.total,
    )


def _run_cleaning_step(
    spark: SparkSession, data_dir: str, settings: CleaningSettings, *shown: str
) -> DataFrame:
    ads = cleaning.clean(read_table(spark, data_dir, "listings"), settings)
    return ads.select([name for name in ads.columns if name in (ROW_ID, *shown)])
