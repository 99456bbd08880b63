"""Ridge and Huber regression on a few dense terms and categorical features of any cardinality.

Rows have a `vector` (see `row_vector`) and a `categories` array with one value per column, where null sets no
indicator. The one-hot encoding is never materialised. A single scan sums the vectors per cell (an observed
combination of categories), so neither the query plan nor the row width grows with cardinality.

The dense terms are eliminated from the normal equations, and the category effects are solved by conjugate gradients.
The solver runs on the driver if the measured size of the cell aggregates is small, and on DataFrames otherwise.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentframe.models.least_squares import dot, matrix_rows
from rentframe.models.row_blocks import huber_matrix_rows, pack_row_blocks
from rentframe.operators.joins import Lookup
from rentframe.sources.tables import create_small_table
from rentframe.sources.workspace import checkpoint, staged

EFFECT_KEYS = ["_column", "_category"]
_EFFECT_SCHEMA = "_column int, _category string, _effect double"

# Convergence tolerance for the squared residual of the normal equations, relative to the target's sum of squares.
_SOLVER_TOLERANCE = 1e-28
_HUBER_TOLERANCE = 1e-7


@dataclass(frozen=True)
class FitResult:
    """The fitted intercept and dense coefficients, the effect of each category, and the final objective value."""

    n_rows: int
    coefficients: list[float]
    effects: Lookup
    objective: float


def with_effects(df: DataFrame, effects: Lookup, categories: list[Column]) -> DataFrame:
    """Add `_effects`, the sum of each row's category effects. Null and unseen categories contribute 0."""
    df = df.withColumn("_effects", F.lit(0.0))
    for index, category in enumerate(categories):
        keyed = df.withColumns({"_column": F.lit(index), "_category": category})
        df = effects.join(keyed).withColumn(
            "_effects", F.expr("_effects + ifnull(_effect, 0)")
        )
        df = df.drop(*EFFECT_KEYS, "_effect")
    return df


def fit_ridge(
    df: DataFrame, n_terms: int, penalty: float, weight: Column | None = None
) -> FitResult:
    """Minimise the mean squared error plus `penalty` times the sum of squared coefficients, excluding the intercept.

    Empty input yields no coefficients.
    """
    # Row 0 of the Gram matrix holds the column sums and is the only row needed per cell.
    cell_key = F.expr("IF(i = 0, categories, NULL) AS categories")
    return _solve(matrix_rows(df, n_terms, [cell_key], weight), n_terms, penalty)


def fit_huber(
    df: DataFrame, n_terms: int, n_columns: int, penalty: float, threshold: float
) -> FitResult:
    """Fit like `fit_ridge`, but with a loss that is linear beyond `threshold` to limit the influence of outliers.

    Uses iteratively reweighted least squares (IRLS) with row weights min(1, threshold / |residual|). An iteration
    never increases the loss, so the loop converges and needs no iteration limit.
    """
    blocks = staged(pack_row_blocks(df, n_terms, n_columns))
    categories = [F.get("categories", index) for index in range(n_columns)]
    fit = _solve(huber_matrix_rows(blocks, n_terms, [], threshold), n_terms, penalty)
    while fit.coefficients:
        sums = huber_matrix_rows(
            with_effects(blocks, fit.effects, categories),
            n_terms,
            fit.coefficients,
            threshold,
        )
        prev_fit = fit
        fit = _solve(sums, n_terms, penalty)
        if abs(prev_fit.objective - fit.objective) <= _HUBER_TOLERANCE * max(
            prev_fit.objective, threshold**2
        ):
            break
    return fit


class _DenseNormalEquations:
    """Normal equations for the intercept and dense terms, built from the Gram matrix of `n` rows."""

    def __init__(self, n: int, matrix: np.ndarray, penalty: float):
        if not np.isfinite(matrix).all():
            raise ValueError("A term or target is infinite")
        self.shrinkage = penalty * n
        self.tolerance = _SOLVER_TOLERANCE * matrix[-1, -1]
        self._n, self._matrix = n, matrix
        self._system = matrix[:-1, :-1] + np.diag(
            [0.0] + [self.shrinkage] * (len(matrix) - 2)
        )

    def explaining(self, sums: np.ndarray) -> np.ndarray:
        """Solve for the coefficients that best predict a quantity, given its cross-products with the row vectors."""
        return np.append(np.linalg.solve(self._system, np.asarray(sums)[:-1]), 0.0)

    def unexplained_target(self) -> np.ndarray:
        """Return the coefficients that map a row vector to its residual under a fit on the dense terms alone."""
        return np.eye(len(self._matrix))[-1] - self.explaining(self._matrix[-1])

    def fit(self, effects: Lookup, sums: np.ndarray) -> FitResult:
        """Compute the dense coefficients and objective, given the cross-products of row effects and row vectors."""
        coefficients = self.explaining(self._matrix[-1] - sums)
        total_loss = self._matrix[-1, -1] - coefficients @ self._matrix[-1] - sums[-1]
        return FitResult(
            self._n, coefficients[:-1].tolist(), effects, total_loss / self._n
        )


def _solve(matrix: DataFrame, n_terms: int, penalty: float) -> FitResult:
    if penalty <= 0:
        raise ValueError(
            "Without a penalty, the effects of categories can't be told from the intercept"
        )
    sums = Lookup(matrix, ["i"])
    return (_solve_in_memory if sums.is_small else _solve_distributed)(
        sums.table, n_terms + 2, penalty
    )


def _solve_in_memory(sums: DataFrame, size: int, penalty: float) -> FitResult:
    def to_lookup(effects: list[tuple]) -> Lookup:
        return Lookup(
            create_small_table(sums.sparkSession, effects, _EFFECT_SCHEMA),
            EFFECT_KEYS,
            known_small=True,
        )

    rows = sums.collect()
    if not (cells := [row for row in rows if row.i == 0]):
        return FitResult(0, [], to_lookup([]), 0.0)
    matrix = np.zeros((size, size))
    np.add.at(matrix, [row.i for row in rows], [row.row for row in rows])
    dense = _DenseNormalEquations(sum(cell.n for cell in cells), matrix, penalty)

    cell_terms = [
        (i, key)
        for i, cell in enumerate(cells)
        for key in enumerate(cell.categories)
        if key[1] is not None
    ]
    term_index = {
        key: i for i, key in enumerate(sorted({key for _, key in cell_terms}))
    }
    cell_ids, term_ids = (
        np.array([(i, term_index[key]) for i, key in cell_terms], int).reshape(-1, 2).T
    )
    cell_sums = np.array([cell.row for cell in cells])
    term_sums = np.zeros((len(term_index), size))
    np.add.at(term_sums, term_ids, cell_sums[cell_ids])

    def matvec(direction: np.ndarray) -> np.ndarray:
        cell_products = cell_sums[:, 0] * np.bincount(
            cell_ids, direction[term_ids], len(cells)
        )
        explained = term_sums @ dense.explaining(direction @ term_sums)
        return (
            np.bincount(term_ids, cell_products[cell_ids])
            + dense.shrinkage * direction
            - explained
        )

    diagonal = term_sums[:, 0] + dense.shrinkage
    effects = _conjugate_gradients(
        matvec, term_sums @ dense.unexplained_target(), diagonal, dense.tolerance
    )
    return dense.fit(
        to_lookup([(*key, effects[i]) for key, i in term_index.items()]),
        effects @ term_sums,
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    residual: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    solution = np.zeros(len(residual))
    direction = np.zeros(len(residual))
    prev_error = np.inf
    while (error := residual @ (residual / diagonal)) > tolerance:
        direction = residual / diagonal + error / prev_error * direction
        product = matvec(direction)
        step = error / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        prev_error = error
    return solution


def _solve_distributed(sums: DataFrame, size: int, penalty: float) -> FitResult:
    """Solve like `_solve_in_memory`, with one DataFrame row per category. Only dense-term vectors are collected."""

    def sum_vectors(factor: str = "1") -> Column:
        return F.expr(
            f"array({', '.join(f'ifnull(sum({factor} * row[{j}]), 0)' for j in range(size))}) AS row"
        )

    matrix, n = np.zeros((size, size)), 0
    for i, count, row in sums.groupBy("i").agg(F.sum("n"), sum_vectors()).collect():
        matrix[i], n = row, max(n, count)
    dense = _DenseNormalEquations(n, matrix, penalty)

    cell_terms = sums.select(
        "categories", "row", F.posexplode("categories").alias(*EFFECT_KEYS)
    ).dropna()
    cooccurrences = checkpoint(
        cell_terms.select(
            F.struct(*EFFECT_KEYS).alias("own"),
            "row",
            F.posexplode("categories").alias(*EFFECT_KEYS),
        )
        .where("_column != own._column AND _category IS NOT NULL")
        .groupBy("own", *EFFECT_KEYS)
        .agg(F.expr("sum(row[0]) AS overlap"))
    )
    initial_state = {
        "diagonal": F.expr("row[0]") + dense.shrinkage,
        "residual": dot(F.col("row"), dense.unexplained_target()),
        "direction": F.lit(0.0),
        "_effect": F.lit(0.0),
    }
    terms = checkpoint(
        cell_terms.groupBy(EFFECT_KEYS).agg(sum_vectors()).withColumns(initial_state)
    )
    prev_error = np.inf
    while (
        error := terms.selectExpr(
            "ifnull(sum(residual * residual / diagonal), 0)"
        ).first()[0]
    ) > dense.tolerance:
        terms = terms.withColumn(
            "direction",
            F.expr("residual / diagonal") + F.col("direction") * (error / prev_error),
        )
        directions = Lookup(terms.select(*EFFECT_KEYS, "direction"), EFFECT_KEYS)
        off_diagonal = (
            directions.join(cooccurrences)
            .groupBy("own")
            .agg(F.expr("sum(overlap * direction) AS others"))
        )
        explained = dot(
            F.col("row"),
            dense.explaining(terms.select(sum_vectors("direction")).first().row),
        )
        product = F.expr("diagonal * direction + ifnull(others, 0)") - explained
        joined = terms.join(off_diagonal.select("own.*", "others"), EFFECT_KEYS, "left")
        terms = checkpoint(joined.withColumn("product", product).drop("others"))
        step = error / terms.selectExpr("sum(direction * product)").first()[0]
        prev_error = error
        terms = terms.withColumn(
            "_effect", F.col("_effect") + F.col("direction") * step
        )
        terms = terms.withColumn(
            "residual", F.col("residual") - F.col("product") * step
        )
    effects = Lookup(terms.select(*EFFECT_KEYS, "_effect"), EFFECT_KEYS)
    return dense.fit(
        effects, np.array(terms.select(sum_vectors("_effect")).first().row)
    )
