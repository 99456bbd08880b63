"""Tests for market, location and audit reports, using synthetic datasets small enough to verify by hand."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from rentframe.operators.association import flag_agreement
from rentframe.operators.cleaning import clean
from rentframe.operators.preprocessing import PreprocessingSettings, Preprocessor
from rentframe.operators.profiling import Profile
from rentframe.plans import location, market
from rentframe.plans.feed import anonymised_locations
from rentframe.plans.place_names import resolve_places
from rentframe.plans.rental import (
    CITY,
    CLEANING,
    MONTH,
    NEIGHBORHOOD,
    PRICE,
    SURFACE,
    YEAR,
    ZONE,
)
from rentframe.sources.schemas import AD_EVENTS, LISTINGS
from rentframe.sources.tables import create_small_table
from tests.support import assert_same_rows, create_df_from_records, collect_sorted_rows

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def create_clean_ads(spark, columns, *rows):
    """Create ads with the cleaned schema, defaulting to zone Z, city C and neighborhood N."""
    schema = clean(create_small_table(spark, [], LISTINGS), CLEANING).schema
    defaults = {ZONE: "Z", CITY: "C", NEIGHBORHOOD: "N"}
    return create_df_from_records(
        spark, schema, [defaults | dict(zip(columns, row, strict=True)) for row in rows]
    )


def create_ads_with_monthly_growth(spark):
    """Create ads for 2022 where ln(1 + rent) increases by 0.01 per month, reaching 10 in December."""
    monthly_rents = [
        (2022, month, math.expm1(10 - (12 - month) / 100)) for month in range(1, 13)
    ]
    return create_clean_ads(spark, [YEAR, MONTH, PRICE], *monthly_rents * 5)


def create_single_row_grid(spark):
    return spark.range(7).selectExpr(
        "id AS id_grid",
        "0 AS grid_row",
        "int(id) AS grid_col",
        *("double(id) AS west", "id + 1D AS east", "0D AS south", "1D AS north"),
        *("id + 0.5D AS longitude", "0.5D AS latitude"),
    )


def test_price_forecast_extrapolates_trend(spark):
    expected = [
        (
            "C",
            date(2023, month, 1),
            12,
            math.expm1(10 + month / 100),
            100 * math.expm1(0.12),
        )
        for month in range(1, 13)
    ]
    assert_same_rows(
        collect_sorted_rows(
            market.price_forecast(create_ads_with_monthly_growth(spark))
        ),
        expected,
    )


def test_rent_cap_applies_only_when_below_forecast_growth(spark):
    impact = market.rent_cap_impact(
        create_ads_with_monthly_growth(spark), caps_pct=(0, 5, 20)
    )
    uncapped_rent = math.expm1(10.12)
    december = date(2023, 12, 1)
    rent_by_cap = {
        0.0: math.expm1(10),
        5.0: 1.05 * math.exp(10) - 1,
        20.0: uncapped_rent,
    }
    expected = [
        (
            "C",
            december,
            cap,
            cap < 20,
            uncapped_rent,
            rent,
            100 * (1 - rent / uncapped_rent),
        )
        for cap, rent in rent_by_cap.items()
    ]
    assert_same_rows(
        collect_sorted_rows(impact.where(F.col("forecast_month") == december)), expected
    )


def test_monthly_trend_handles_year_boundary_and_missing_months(spark):
    rents = [
        (2021, 1, 90.0),
        (2021, 1, 110.0),
        (2021, 12, 120.0),
        (2022, 1, 150.0),
        (2022, 3, 300.0),
    ]
    trend = market.monthly_price_trend(
        create_clean_ads(spark, [YEAR, MONTH, PRICE], *rents)
    ).drop("zone_name")
    assert collect_sorted_rows(trend) == [
        (2021, 1, 2, 100, None, None),
        (2021, 12, 1, 120, None, None),
        (2022, 1, 1, 150, 25, 50),
        (2022, 3, 1, 300, None, None),
    ]


def test_amenity_gap_excludes_null_flags(spark):
    ads = create_clean_ads(
        spark,
        ["pileta", PRICE],
        (True, 100.0),
        (True, 200.0),
        (False, 120.0),
        (None, 999.0),
    )
    gap = (
        market.amenity_gap_by_zone(ads)
        .where("column_name = 'pileta'")
        .drop("zone_name", "column_name")
    )
    assert collect_sorted_rows(gap) == [(2, 1, 150, 120, 25)]


def test_bundle_includes_ads_with_superset_of_its_amenities(spark):
    ads = create_clean_ads(
        spark,
        ["gimnasio", "pileta", PRICE],
        (True, True, 300.0),
        (False, True, 200.0),
        (None, None, 100.0),
    )
    bundles = market.amenity_bundle_prices(ads, ("gimnasio", "pileta")).select(
        "bundle", "n", "median_price"
    )
    assert collect_sorted_rows(bundles) == [
        ("any", 3, 200),
        ("gimnasio", 1, 300),
        ("gimnasio+pileta", 1, 300),
        ("pileta", 2, 250),
    ]


def test_neighborhoods_rank_by_rent_per_square_metre_and_then_by_name(spark):
    rows = [
        ("Large", 900.0, 100.0),
        ("Small", 400.0, 20.0),
        ("Also small", 200.0, 10.0),
    ] * 2 + [("Lone", 999.0, 1.0)]
    ranking = market.neighborhood_price_ranking(
        create_clean_ads(spark, [NEIGHBORHOOD, PRICE, SURFACE], *rows), min_ads=2
    )
    assert collect_sorted_rows(
        ranking.select("position", "neighborhood", "median_price", "median_price_m2")
    ) == [
        (1, "Also small", 200, 20),
        (2, "Small", 400, 20),
        (3, "Large", 900, 9),
    ]


def test_prices_are_aggregated_by_station_distance_band(spark):
    rent_by_distance = {100: 300.0, 249: 100.0, 251: 100.0, 5_000: 50.0}
    points = [
        (0.0, metres / METRES_PER_DEGREE, rent, 10.0)
        for metres, rent in rent_by_distance.items()
    ]
    ads = create_clean_ads(spark, ["longitude", "latitude", PRICE, SURFACE], *points)
    station = spark.sql(
        "SELECT 1L AS place_id, 'rail_station' AS kind, 0D AS longitude, 0D AS latitude"
    )
    bands = location.price_by_station_distance(
        ads, location.nearest_stations(ads, station)
    )
    assert collect_sorted_rows(bands) == [
        ("Z", 0, 2, 20, 100),
        ("Z", 250, 1, 10, 0),
        ("Z", 2_000, 1, 5, -50),
    ]


def test_smoothing_uses_two_cell_radius_and_weights_by_ad_count(spark):
    ads = create_clean_ads(
        spark,
        ["id_grid", PRICE],
        (0, math.expm1(1)),
        (0, math.expm1(2)),
        (3, math.expm1(6)),
    )
    expected = [
        (0, 2, 2, 1.5),
        (1, 0, 3, 3.0),
        (2, 0, 3, 3.0),
        (3, 1, 1, 6.0),
        (4, 0, 1, 6.0),
        (5, 0, 1, 6.0),
    ]
    assert_same_rows(
        collect_sorted_rows(
            location.smoothed_cell_prices(ads, create_single_row_grid(spark))
        ),
        [*expected, (6, 0, 0, None)],
    )


def test_anonymised_locations_snap_to_cell_centroid(spark):
    columns = ["event_id", "event_type", "exact_longitude", "exact_latitude"]
    rows = [
        (1, "publish", 0.9, 0.1),
        (2, "edit", 1.0, 0.0),
        (3, "edit", 1.0, 1.0),
        (4, "withdraw", 0.9, 0.1),
    ]
    events = create_df_from_records(
        spark, AD_EVENTS, [dict(zip(columns, row, strict=True)) for row in rows * 2]
    )
    snapped = anonymised_locations(events, create_single_row_grid(spark)).drop("ad_id")
    assert collect_sorted_rows(snapped) == [
        (1, 0, 0.5, 0.5),
        (2, 1, 1.5, 0.5),
        (3, None, None, None),
    ]


def test_resolve_places_canonicalizes_names_and_falls_back_to_grid_cell(spark):
    expected_by_input = {
        (1, "Río", "Álamos"): ("Río", "Álamos", "name"),
        (1, "Río", " alamos"): ("Río", "Álamos", "name"),
        (None, "RIO", "Álamos"): ("Río", "Álamos", "name"),
        (1, "Río", "near the park"): ("Río", "Álamos", "cell"),
        (1, " ", None): ("Río", "Álamos", "cell"),
        (2, "Río", "Too rare"): (None, None, "unresolved"),
    }
    columns = ["id_grid", CITY, NEIGHBORHOOD]
    resolved = resolve_places(
        create_clean_ads(spark, columns, *expected_by_input), min_ads=3
    ).select(*columns, "city", "neighborhood", "method")
    assert {
        row[:3]: row[3:] for row in collect_sorted_rows(resolved)
    } == expected_by_input


def test_flag_agreement_computes_contingency_table_and_phi_coefficient(spark):
    flag_pairs = (
        [(True, True)] * 3 + [(True, False)] + [(False, False)] * 2 + [(None, True)]
    )
    agreement = flag_agreement(
        create_small_table(spark, flag_pairs, "a boolean, b boolean"), ["b", "a"]
    )
    assert_same_rows(
        collect_sorted_rows(agreement),
        [("a", "b", 3, 1, 0, 2, 6 / math.sqrt(4 * 2 * 3 * 3))],
    )


def test_drop_candidates_reports_first_matching_reason(spark):
    reason_by_expr = {
        "IF(id < 9, 0, NULL)": "null_or_zero",
        "IF(id = 0, 'flat', NULL)": "constant",
        "IF(id < 2, id + 1, NULL)": "mostly_null",
        "IF(id < 29, 'Sí', 'No')": "low_variance",
        "IF(id < 30, 'Sí', 'No')": None,
    }
    df = spark.range(300).selectExpr(
        *[f"{expr} AS c{i}" for i, expr in enumerate(reason_by_expr)]
    )
    candidates = (
        Profile.of(df).drop_candidates(df.columns).select("column_name", "reason")
    )
    assert [reason for _, reason in collect_sorted_rows(candidates)] == list(
        reason_by_expr.values()
    )


def test_preprocessor_audit_reports_data_drift(spark):
    settings = PreprocessingSettings(
        cap=("x",), cap_quantiles=(0.0, 1.0), standardize=("x",)
    )
    preprocessor = Preprocessor.fit(
        create_small_table(spark, [[0.0], [10.0], [20.0]], "x double"), settings
    )
    audit = preprocessor.audit(
        create_small_table(spark, [[-5.0], [20.0], [30.0], [99.0], [None]], "x double")
    )
    assert collect_sorted_rows(audit) == [
        ("x", 4, 1, 2, pytest.approx(0.5), pytest.approx(1.0))
    ]
