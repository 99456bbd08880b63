"""Test how often, and at what granularity, model fitting scans the training data."""

import pytest
from pyspark.sql import functions as F
from rentframe.models.sparse_ridge import fit_huber
from tests.support import measure_rows_read_per_task, values

NUM_ROWS = 20_000


@pytest.fixture
def rows(spark):
    features_df = spark.range(0, NUM_ROWS, numPartitions=1).selectExpr(
        "id", "id % 7 AS a", "id % 11 AS b"
    )
    return features_df.withColumn("y", F.expr("exp(5 + a / 7 + b / 11)"))


@pytest.mark.parametrize(
    "categories", [[], ["string(nullif(id % 3, 0))", "string(id % 2)"]]
)
def test_huber_fit_iterations_read_blocks_instead_of_rows(spark, rows, categories):
    vector_expr = "array(1D, a, 2 * a + IF(id % 101 = 0, 50, 0)) AS vector"
    training_df = rows.selectExpr(
        vector_expr,
        f"CAST(array({', '.join(categories)}) AS ARRAY<STRING>) AS categories",
    )
    models = []
    rows_read = measure_rows_read_per_task(
        spark,
        lambda: models.append(fit_huber(training_df, 1, len(categories), 0.001, 0.3)),
    )
    assert sum(rows_read) < 2 * NUM_ROWS
    assert models[0].n_rows == NUM_ROWS and models[0].coefficients == pytest.approx(
        [0, 2], abs=0.01
    )
