"""Linear models with named terms: a coefficient per numeric or boolean feature, and a table of category effects."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentframe.functions.names import column, column_name_at, require_columns
from rentframe.functions.numbers import indicator, number, weighted_mean
from rentframe.models.least_squares import dot, row_vector
from rentframe.models.sparse_ridge import (
    EFFECT_KEYS,
    fit_huber,
    fit_ridge,
    with_effects,
)
from rentframe.operators.joins import Lookup
from rentframe.sources.documents import load_document, save_document
from rentframe.sources.tables import create_small_table, write_table

INTERCEPT = "intercept"


@dataclass(frozen=True)
class Design:
    """Specification for encoding a row as non-null numeric features.

    Missing numeric values are imputed with the column mean, and a flag is 1 only where true. Each column in
    `categories` is implicitly one-hot encoded, regardless of its cardinality.
    """

    means: Mapping[str, float]
    flags: tuple[str, ...]
    categories: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        flag_cols: Sequence[str],
        categorical_cols: Sequence[str],
        weight: str | None = None,
    ) -> Self:
        """Compute imputation means, optionally weighted by the `weight` column. All-null columns get 0."""
        require_columns(df, categorical_cols)
        mean_exprs = [
            weighted_mean(col, column(weight)) if weight else F.avg(col)
            for col in map(number, numeric_cols)
        ]
        means = df.select(F.array(*mean_exprs)).first()[0] if numeric_cols else []
        fill_values = {
            name: mean or 0.0 for name, mean in zip(numeric_cols, means, strict=True)
        }
        return cls(fill_values, tuple(flag_cols), tuple(categorical_cols))

    def dense_terms(self) -> dict[str, Column]:
        """Return the numeric and flag feature expressions, keyed by column name."""
        numeric_terms = {
            name: F.coalesce(number(name), F.lit(mean))
            for name, mean in self.means.items()
        }
        return numeric_terms | {name: indicator(name) for name in self.flags}

    def category_values(self) -> list[Column]:
        """Return the categorical columns cast to string."""
        return [column(name).cast("string") for name in self.categories]


@dataclass(frozen=True)
class _DenseParameters:
    design: Design
    n_rows: int
    coefficients: Mapping[str, float]


@dataclass(frozen=True)
class LinearModel:
    """A design with the intercept, coefficients and effects fitted on `n_rows` rows. Empty input yields none."""

    design: Design
    n_rows: int
    coefficients: Mapping[str, float]
    effects: Lookup

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        design: Design,
        target_col: str,
        penalty: float,
        huber_threshold: float | None = None,
    ) -> Self:
        """Minimise the mean squared error, or the mean Huber loss, with L2 regularisation of strength `penalty`."""
        terms = design.dense_terms()
        train_df = df.where(number(target_col).isNotNull()).select(
            row_vector(list(terms.values()), number(target_col)),
            F.array(*design.category_values())
            .cast("array<string>")
            .alias("categories"),
        )
        if huber_threshold is None:
            fit = fit_ridge(train_df, len(terms), penalty)
        else:
            fit = fit_huber(
                train_df, len(terms), len(design.categories), penalty, huber_threshold
            )
        return cls(
            design,
            fit.n_rows,
            dict(zip([INTERCEPT, *terms], fit.coefficients, strict=False)),
            fit.effects,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        dense_params = load_document(
            spark, f"{path}/coefficients.json", _DenseParameters
        )
        effects = Lookup(spark.read.parquet(f"{path}/effects"), EFFECT_KEYS)
        return cls(
            dense_params.design, dense_params.n_rows, dense_params.coefficients, effects
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory."""
        write_table(self.effects.table, f"{path}/effects")
        save_document(
            spark,
            f"{path}/coefficients.json",
            _DenseParameters(self.design, self.n_rows, self.coefficients),
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as `output_col`, which is null if the model has no coefficients."""
        if not self.coefficients:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        terms = {INTERCEPT: F.lit(1.0), **self.design.dense_terms()}
        dense_prediction = dot(
            F.array(*terms.values()), [self.coefficients[term] for term in terms]
        )
        joined = with_effects(df, self.effects, self.design.category_values())
        return joined.withColumn(output_col, dense_prediction + F.col("_effects")).drop(
            "_effects"
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return (term, coefficient), including the intercept. Category indicators are named `column=category`."""
        term = F.concat_ws(
            "=", column_name_at(self.design.categories, "_column"), "_category"
        )
        dense_coefficients = create_small_table(
            spark, self.coefficients.items(), "term string, coefficient double"
        )
        return dense_coefficients.union(self.effects.table.select(term, "_effect"))
