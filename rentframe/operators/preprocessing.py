"""Feature transforms that are fitted once and then applied to any batch or streaming DataFrame.

Fitting scans the table at most three times, regardless of the number of columns: twice for the capping bounds and
once for the means and standard deviations. Transforming is a projection with the fitted parameters as literals.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.functions.names import existing_columns
from rentframe.functions.numbers import clip, mean, number, sample_std
from rentframe.operators.cleaning import CombinedFlag, add_any_flag
from rentframe.operators.quantiles import GroupedValues
from rentframe.sources.documents import load_document, save_document
from rentframe.sources.tables import create_small_table

_FILE_NAME = "preprocessing.json"

# An audit does not count a value as clipped if it is within this tolerance of the bound.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PreprocessingSettings:
    """The columns each transform applies to. Transforms are optional and run in the order listed here."""

    log: tuple[str, ...] = ()
    cap: tuple[str, ...] = ()
    cap_quantiles: tuple[float, float] = (0.01, 0.99)
    standardize: tuple[str, ...] = ()
    any_flag: CombinedFlag | None = None

    def only(self, names: Collection[str]) -> Self:
        """Return a copy of the settings restricted to the given output columns."""
        log, cap, standardize = (
            tuple(name for name in step if name in names)
            for step in (self.log, self.cap, self.standardize)
        )
        any_flag = (
            self.any_flag if self.any_flag and self.any_flag.name in names else None
        )
        return replace(
            self, log=log, cap=cap, standardize=standardize, any_flag=any_flag
        )


@dataclass(frozen=True)
class Bounds:
    """A column's capping bounds. Both are None if there were no values to fit on."""

    lower: float | None = None
    upper: float | None = None

    def apply(self, value: Column) -> Column:
        """Clip the value to the bounds."""
        return clip(value, self.lower, self.upper)


@dataclass(frozen=True)
class Scaling:
    """A column's mean and sample standard deviation."""

    mean: float | None = None
    std: float | None = None

    def apply(self, value: Column) -> Column:
        """Return the z-score, or null if the scaling was fitted on fewer than two distinct values."""
        return (
            (value - self.mean) / self.std if self.std else F.lit(None).cast("double")
        )


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing settings and their fitted parameters."""

    settings: PreprocessingSettings
    bounds: Mapping[str, Bounds] = field(default_factory=dict)
    scalings: Mapping[str, Scaling] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        settings: PreprocessingSettings,
        weight_column: str | None = None,
    ) -> Self:
        """Fit the bounds on the log-transformed values, then the scaling on the capped values.

        `weight_column` holds frequency weights: the number of observations each row represents.
        """
        log_df = log_transform(df, settings.log)
        bounds = fit_bounds(log_df, settings.cap, settings.cap_quantiles, weight_column)
        return cls(
            settings,
            bounds,
            fit_scalings(cap(log_df, bounds), settings.standardize, weight_column),
        )

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> Self:
        """Load a preprocessor written by `save`."""
        return load_document(spark, f"{directory}/{_FILE_NAME}", cls)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the settings and fitted parameters, overwriting any existing file."""
        save_document(spark, f"{directory}/{_FILE_NAME}", self)

    def transform(self, df: DataFrame) -> DataFrame:
        """Log-transform, cap, standardise and add the combined flag, without refitting on `df`."""
        df = standardize(
            cap(log_transform(df, self.settings.log), self.bounds), self.scalings
        )
        return (
            add_any_flag(df, self.settings.any_flag) if self.settings.any_flag else df
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the bounds, mean and standard deviation of each fitted column, with null where not applicable."""
        rows = []
        for name in {**self.bounds, **self.scalings}:
            bounds = self.bounds.get(name, Bounds())
            scaling = self.scalings.get(name, Scaling())
            rows.append((name, bounds.lower, bounds.upper, scaling.mean, scaling.std))
        schema = "column_name string, lower_bound double, upper_bound double, mean double, std double"
        return create_small_table(spark, rows, schema)

    def audit(self, df: DataFrame) -> DataFrame:
        """Check new data for drift against the fitted parameters.

        Return one row per fitted column with its non-null count, the number of values clipped at each bound, and
        the mean and standard deviation of its z-scores, which are near 0 and 1 if the data has not drifted.
        """
        params_df = self.parameters(df.sparkSession)
        fitted_columns = list({**self.bounds, **self.scalings})
        values = GroupedValues.of_columns(
            log_transform(df, self.settings.only(fitted_columns).log), fitted_columns
        )
        capped = clip(F.col("value"), F.col("lower_bound"), F.col("upper_bound"))
        z_score = F.try_divide(capped - F.col("mean"), "std")
        out_of_bounds = {
            "n_below": f"value < lower_bound - {_BOUND_TOLERANCE}",
            "n_above": f"value > upper_bound + {_BOUND_TOLERANCE}",
        }
        return (
            values.labelled(values.rows)
            .join(F.broadcast(params_df), "column_name")
            .unionByName(params_df, allowMissingColumns=True)
            .withColumn("z", z_score)
            .groupBy("column_name")
            .agg(
                F.count("value").alias("n"),
                *[
                    F.expr(
                        f"nvl2(max(lower_bound), count_if({condition}), NULL) {name}"
                    )
                    for name, condition in out_of_bounds.items()
                ],
                mean(F.col("z")).alias("z_mean"),
                sample_std(F.col("z")).alias("z_std"),
            )
        )


def log_transform(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace each column with ln(1 + x), which is null for x <= -1."""
    return df.withColumns(
        {
            name: F.log1p(number(name))
            for name in existing_columns(df, names, "log_transform")
        }
    )


def fit_bounds(
    df: DataFrame,
    names: Sequence[str],
    quantiles: tuple[float, float],
    weight_column: str | None = None,
) -> dict[str, Bounds]:
    """Compute the exact lower and upper quantiles of each column, with optional frequency weights."""
    names = existing_columns(df, names, "fit_bounds")
    return fit_grouped_bounds(
        GroupedValues.of_columns(df, names, weight=weight_column), names, quantiles
    )


def fit_grouped_bounds(
    values: GroupedValues, names: Sequence[str], quantiles: tuple[float, float]
) -> dict[str, Bounds]:
    """Fit bounds as in `fit_bounds`, from values already grouped by `column_name`."""
    lower, upper = quantiles
    if lower > upper:
        raise ValueError(f"The lower quantile exceeds the upper one: {quantiles}")
    if not names:
        return {}
    quantiles_df = values.quantiles({"lower": lower, "upper": upper})
    bounds = {
        row.column_name: Bounds(row.lower, row.upper) for row in quantiles_df.collect()
    }
    return {name: bounds.get(name, Bounds()) for name in names}


def cap(df: DataFrame, bounds: Mapping[str, Bounds]) -> DataFrame:
    """Clip each column to its bounds. Bounds can be fractional, so the columns are cast to double."""
    return df.withColumns(
        {
            name: bounds[name].apply(number(name))
            for name in existing_columns(df, bounds, "cap")
        }
    )


def fit_scalings(
    df: DataFrame, names: Sequence[str], weight_column: str | None = None
) -> dict[str, Scaling]:
    """Compute the mean and sample standard deviation of each column, with optional frequency weights."""
    if not (names := existing_columns(df, names, "fit_scalings")):
        return {}
    if weight_column:
        moments_df = GroupedValues.of_columns(df, names, weight=weight_column).moments()
        scalings = {
            names[row.column_name]: Scaling(row.mean, row.std)
            for row in moments_df.collect()
        }
        return {name: scalings.get(name, Scaling()) for name in names}
    moments = df.agg(
        *[F.struct(mean(value), sample_std(value)) for value in map(number, names)]
    ).first()
    return {
        name: Scaling(*mean_std) for name, mean_std in zip(names, moments, strict=True)
    }


def standardize(df: DataFrame, scalings: Mapping[str, Scaling]) -> DataFrame:
    """Replace each column with its z-score."""
    names = existing_columns(df, scalings, "standardize")
    return df.withColumns({name: scalings[name].apply(number(name)) for name in names})
