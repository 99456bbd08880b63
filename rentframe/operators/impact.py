"""Compare the exact median of a target column across groups. The target is not transformed."""

from collections.abc import Sequence
from itertools import compress, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentframe.functions.names import columns, existing_columns, quoted, require_columns
from rentframe.functions.numbers import number, percent_change, total
from rentframe.operators.categories import has_natural_order, typed_value
from rentframe.operators.distributions import group_by_flag_state
from rentframe.operators.ordering import with_position
from rentframe.operators.quantiles import GroupedValues
from rentframe.operators.value_counts import CELL_KEYS, unpivot_cells, decode_cells
from rentframe.sources.tables import create_small_table
from rentframe.sources.workspace import checkpoint

# Sentinel group containing all rows, so the overall median is computed together with the group medians.
_OVERALL_KEY = "_everything"

EMPTY_BUNDLE = "any"


def flag_median_impact(df: DataFrame, flags: Sequence[str], target: str) -> DataFrame:
    """Return, per flag, the percent change from the overall median to the median of rows where the flag is true.

    A flag that is never true has an impact of 0. `position` ranks the flags by descending impact.
    """
    require_columns(df, [target])
    flags, value = existing_columns(df, flags, "flag_median_impact"), number(target)
    masked_cols = [
        F.when(flag, value).alias(name)
        for name, flag in zip(flags, columns(flags), strict=True)
    ]
    values = GroupedValues.of_columns(
        df.select(*masked_cols, value.alias(_OVERALL_KEY)), [*flags, _OVERALL_KEY]
    )
    medians_df = checkpoint(values.medians("median_true"))
    impact = percent_change(F.col("median_true"), F.col("median_overall"))
    rank_window = Window.partitionBy("median_overall").orderBy(
        F.desc_nulls_last("impact_pct"), "column_name"
    )
    return (
        create_small_table(
            df.sparkSession, [[name] for name in flags], "column_name string"
        )
        .join(medians_df.drop("n"), "column_name", "left")
        .withColumn("median_overall", _overall(medians_df, "median_true"))
        .withColumn(
            "impact_pct", F.when(F.isnull("median_true"), 0.0).otherwise(impact)
        )
        .withColumn("position", F.row_number().over(rank_window))
    )


def category_median_impact(
    df: DataFrame, category_cols: Sequence[str], target: str
) -> DataFrame:
    """Return, per non-null category of each column, the percent change from the overall median to its median.

    `position` orders numeric and boolean categories by ascending value, and strings by descending impact.
    """
    require_columns(df, [target])
    category_cols = [
        *existing_columns(df, category_cols, "category_median_impact"),
        _OVERALL_KEY,
    ]
    # Give rows with a null target zero weight, so their categories are listed without affecting any median.
    value_cols = {
        "value": F.coalesce(number(target), F.lit(0.0)),
        "weight": number(target).isNotNull().cast("bigint"),
    }
    unpivoted_df = unpivot_cells(
        df.withColumn(_OVERALL_KEY, F.lit(True)), category_cols, value_cols
    )
    encoded_medians_df = (
        GroupedValues(unpivoted_df, CELL_KEYS)
        .medians(at_least=0)
        .selectExpr(*CELL_KEYS, "IF(n > 0, median, NULL) AS median_group")
    )
    decoded_medians_df = decode_cells(encoded_medians_df, category_cols).where(
        "value IS NOT NULL"
    )
    medians_df = checkpoint(
        decoded_medians_df.select("column_name", *typed_value(), "median_group")
    )
    impacts_df = (
        medians_df.where(F.col("column_name") != _OVERALL_KEY)
        .withColumn("median_overall", _overall(medians_df, "median_group"))
        .withColumn(
            "impact_pct", percent_change(F.col("median_group"), F.col("median_overall"))
        )
    )
    impact_order = F.when(~has_natural_order(df), F.col("impact_pct")).desc_nulls_last()
    ranked_df = with_position(
        impacts_df,
        ["column_name"],
        [impact_order, F.col("value_number"), F.col("value_text")],
    )
    return ranked_df.select(
        "column_name", F.col("position").cast("int"), *impacts_df.columns[1:]
    )


def flag_gaps(
    df: DataFrame, flags: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Return, per group and flag, the count and median of the true and false rows, and the medians' `gap_pct`."""
    conditions = {"true": F.expr("state = 'True'"), "false": F.expr("state = 'False'")}
    return (
        group_by_flag_state(df, flags, number(target), by)
        .medians()
        .groupBy(*columns(by), "column_name")
        .agg(
            *[
                total(F.col("n"), cond).alias(f"n_{state}")
                for state, cond in conditions.items()
            ],
            *[
                F.max(F.when(cond, F.col("median"))).alias(f"median_{state}")
                for state, cond in conditions.items()
            ],
        )
        .withColumn(
            "gap_pct", percent_change(F.col("median_true"), F.col("median_false"))
        )
    )


def bundle_medians(
    df: DataFrame, flags: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    """Return (*by, bundle, n, median, uplift_pct) for each subset of flags that are all true in some row of a group.

    Intended for a small number of flags. A bundle is named by joining its flags alphabetically with `+`.
    Uplift is relative to the empty bundle, `any`.
    """
    flags = sorted(set(flags))
    require_columns(df, [*flags, target])
    # Encode each bundle as a bitmask, with the first flag as the most significant bit.
    labels = [
        "+".join(compress(flags, bits)) or EMPTY_BUNDLE
        for bits in product((0, 1), repeat=len(flags))
    ]
    mask_terms = [
        f"IF({quoted(name)}, {1 << bit}, 0)" for bit, name in enumerate(reversed(flags))
    ]
    bundles_df = (
        df.select(
            *columns(by),
            F.expr(" + ".join(["0", *mask_terms])).alias("_owned"),
            number(target).alias("value"),
        )
        .withColumn("bundle", F.expr("explode(sequence(0, _owned))"))
        .where("bundle & _owned = bundle")
    )
    baseline = F.max(F.expr(f"IF(bundle = '{EMPTY_BUNDLE}', median, NULL)")).over(
        Window.partitionBy(columns(by))
    )
    medians_df = GroupedValues(
        bundles_df, [*by, "bundle"], {"bundle": labels}
    ).medians()
    return medians_df.withColumn(
        "uplift_pct", percent_change(F.col("median"), baseline)
    )


def _overall(medians_df: DataFrame, median_col: str) -> Column:
    return (
        medians_df.where(F.col("column_name") == _OVERALL_KEY)
        .select(median_col)
        .scalar()
    )
