"""Data profiling report for a raw export, written as a directory of tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentframe.operators.profiling import Profile
from rentframe.operators.repeats import DUPLICATE_COUNT, deduplicate_with_counts
from rentframe.plans.rental import RAW_CATEGORICALS
from rentframe.session import map_concurrently
from rentframe.sources.tables import write_table


def write_profile_report(
    raw_ads: DataFrame, output_dir: str, id_column: str | None = None
) -> DataFrame:
    """Write a profile of the raw ads, overwriting any existing one, and return the per-column summary.

    `id_column` is not profiled; it makes deduplication cheaper. All tables are derived from the same value
    counts, so they are consistent with each other.
    """
    columns = [name for name in raw_ads.columns if name != id_column]
    profile = Profile.of(
        deduplicate_with_counts(raw_ads, id_column),
        columns,
        copies=F.col(DUPLICATE_COUNT),
    )
    categorical_profile = profile.only(RAW_CATEGORICALS)
    table_builders = {
        "summary": profile.summary,
        "column_info": profile.raw_column_info,
        "duplicate_count": profile.duplicate_count,
        "describe_raw": profile.describe,
        "value_frequencies": categorical_profile.frequencies,
        "categorical_profile": categorical_profile.categorical,
    }
    summary, *_ = map_concurrently(
        raw_ads.sparkSession,
        lambda name: write_table(table_builders[name](), f"{output_dir}/{name}"),
        table_builders,
    )
    return summary
