"""Test model versioning: a failed save or a worse candidate leaves the live version unchanged."""

import pytest
from pyspark.sql import functions as F
from rentframe.plans.cleaning import with_row_id
from rentframe.plans.linear_pricing import LinearPriceModel, is_test_row, refresh_model
from rentframe.plans.rental import PRICE
from rentframe.queries.inputs import build_merged_table
from rentframe.queries.pricing import refresh_price_model
from rentframe.sources.tables import read_table, create_small_table
from rentframe.sources.versions import live_version_path
from tests.support import collect_sorted_rows, values


@pytest.fixture(scope="module")
def merged(spark, small_data):
    return build_merged_table(spark, small_data)


def test_refresh_promotes_candidate_only_if_better(spark, merged, tmp_path):
    def refresh_and_get_live_version():
        return refresh_model(merged, str(tmp_path)).where(
            "is_live"
        ).first().model, live_version_path(spark, str(tmp_path))

    LinearPriceModel.fit(
        merged.where(~is_test_row()).withColumn(PRICE, F.col(PRICE) * 9)
    ).save(spark, str(tmp_path))
    initial_path = live_version_path(spark, str(tmp_path))
    model_name, promoted_path = refresh_and_get_live_version()
    assert model_name == "candidate" and promoted_path != initial_path
    assert (
        refresh_and_get_live_version() == ("current", promoted_path)
        and len(list((tmp_path / "versions").iterdir())) == 3
    )


def test_refresh_keeps_current_model_on_empty_input(spark, empty_data):
    report = collect_sorted_rows(refresh_price_model(spark, empty_data))
    assert report == [
        ("candidate", 0, 0, None, None, False),
        ("current", 0, 0, None, None, True),
    ]


def test_row_id_uses_given_columns_or_defaults_to_all(spark):
    ads = create_small_table(
        spark,
        [("a", 1.0), ("a", 2.0), ("b", 1.0), ("b", 1.0)],
        "code string, rent double",
    )
    assert len(set(values(with_row_id(ads, ["code"]), "row_id"))) == 2
    assert len(set(values(with_row_id(ads), "row_id"))) == 3
