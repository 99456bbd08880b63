"""Value-level tests for the cleaning steps and validation rules."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rentframe.functions.text import normalize_name
from rentframe.operators import cleaning
from rentframe.operators.cleaning import (
    CleaningSettings,
    CombinedFlag,
    DateFeatures,
    PartOfTotal,
    clean,
)
from rentframe.plans.cleaning import read_report, write_clean_table
from rentframe.plans.rental import CLEANING
from rentframe.sources.documents import from_json, to_json
from rentframe.sources.tables import read_table, create_small_table
from tests.support import (
    NAN,
    get_physical_plan,
    collect_sorted_rows,
    run_reference_sql,
    values,
)

FLAG_PAIRS = [(True, None), (False, None), (False, False), (None, None)]


def create_string_df(spark, *items):
    return create_small_table(spark, [[item] for item in items], "x string")


def test_normalize_flags_ignores_case_and_padding_and_nulls_unknown_values(spark):
    truthy = ["SÍ", "\tsi ", "1.0", "yEs\xa0"]
    falsy = ["No", "0.0", "\N{EM SPACE}0"]
    unknown = ["true", "2", "", None]
    flags = cleaning.normalize_flags(
        create_string_df(spark, *truthy, *falsy, *unknown), ["x"]
    )
    assert values(flags, "x") == [True] * 4 + [False] * 3 + [None] * 4


def test_normalize_flags_accepts_numbers_and_is_idempotent(spark):
    df = create_small_table(spark, [(1, 0.0), (0, 1.0), (2, NAN)], "a int, b double")
    normalized_twice = cleaning.normalize_flags(
        cleaning.normalize_flags(df, "ab"), "ab"
    )
    assert collect_sorted_rows(normalized_twice) == [
        (False, True),
        (True, False),
        (None, None),
    ]


@pytest.mark.parametrize("name", ["either", "a"])
def test_merge_flags_uses_three_valued_logic_and_replaces_inputs(spark, name):
    df = create_small_table(spark, FLAG_PAIRS, "a boolean, b boolean")
    merged = cleaning.merge_flags(df, CombinedFlag(name, ("a", "b")))
    assert merged.columns == [name]
    assert values(merged, name) == [True, None, False, None]


def test_any_flag_treats_null_as_false_and_skips_missing_columns(spark):
    df = create_small_table(spark, FLAG_PAIRS, "a boolean, b boolean")
    flagged = cleaning.add_any_flag(df, CombinedFlag("any", ("a", "b", "c")))
    assert values(flagged, "any") == [True, False, False, False]
    assert cleaning.add_any_flag(df, CombinedFlag("any", ("c",))).columns == ["a", "b"]


def test_parse_age_extracts_first_digit_sequence(spark):
    ages = create_string_df(
        spark,
        "A Estrenar",
        " a estrenar",
        "120 años",
        "-5",
        "1.5",
        "sin dato",
        "５",
        None,
    )
    assert values(cleaning.parse_age(ages, "x"), "x") == [
        0,
        None,
        120,
        5,
        1,
        None,
        None,
        None,
    ]


def test_date_features_derives_elapsed_months_and_calendar_month(spark):
    dates = create_string_df(
        spark, "2021-02-01", "2020-12-31", "2021-13-01", "2021-02", "2021-02-01 ", None
    )
    features = cleaning.date_features(dates, DateFeatures("x", date(2021, 1, 1)))
    assert (
        list(map(tuple, features.collect()))
        == [(31 / 30.44, 2), (-1 / 30.44, 12)] + [(None, None)] * 4
    )


def test_date_features_supports_custom_format_and_date_type(spark):
    origin = date(2022, 3, 1)
    from_string = cleaning.date_features(
        create_string_df(spark, "01/03/2022"), DateFeatures("x", origin, "dd/MM/yyyy")
    )
    from_date = cleaning.date_features(
        create_small_table(spark, [[origin]], "x date"), DateFeatures("x", origin)
    )
    assert (
        collect_sorted_rows(from_string) == collect_sorted_rows(from_date) == [(0.0, 3)]
    )


def test_nulls_negative_numeric_strings_and_preserves_other_strings(spark):
    settings = CleaningSettings(non_negative=("x",), non_zero_rooms=("x",))
    cleaned = clean(
        create_string_df(spark, "-1", " -2e3", "-1d", "0", "abc", None), settings
    )
    assert values(cleaned, "x") == [None, None, "-1d", "0", "abc", None]


def test_part_exceeding_total_is_nulled_unless_total_is_missing(spark):
    df = create_small_table(
        spark,
        [(2, 3), (2, 2), (None, 3), (NAN, 3), (0, 2), (1, NAN)],
        "total double, part double",
    )
    cleaned = clean(df, CleaningSettings(surfaces=PartOfTotal("part", "total")))
    assert values(cleaned, "part") == [None, 2, 3, 3, None, None]


def test_validation_rules_apply_sequentially(spark):
    df = create_small_table(
        spark, [(1, 0, 2), (2, 1, 2)], "id bigint, rooms int, beds int"
    )
    audit = cleaning.build_audit(
        df,
        CleaningSettings(non_zero_rooms=("rooms",), rooms=PartOfTotal("beds", "rooms")),
    )
    assert collect_sorted_rows(audit.cleaned()) == [(1, None, 2), (2, 1, None)]
    assert collect_sorted_rows(audit.counts()) == [
        ("null_zero_rooms", "rooms", 1),
        ("room_consistency", "beds", 1),
    ]
    assert collect_sorted_rows(audit.violations("id")) == [
        (1, "rooms", "null_zero_rooms", 0),
        (2, "beds", "room_consistency", 2),
    ]


def test_missing_columns_are_skipped_with_warning(spark, caplog):
    df = create_small_table(spark, [(1, "Sí")], "id bigint, PILETA string")
    audit = cleaning.build_audit(df, CLEANING)
    assert collect_sorted_rows(audit.cleaned()) == [(1, "Sí")]
    assert (
        collect_sorted_rows(audit.counts())
        == collect_sorted_rows(audit.violations("id"))
        == []
    )
    assert (
        collect_sorted_rows(cleaning.find_unparseable_values(df, CLEANING, "id")) == []
    )
    assert "pileta" in caplog.text and "meslisting" in caplog.text


def test_supports_column_names_with_dots_and_spaces(spark):
    df = create_small_table(spark, [("si", -1)], "`a.b` string, `c d` int")
    assert collect_sorted_rows(
        clean(df, CleaningSettings(flags=("a.b",), non_negative=("c d",)))
    ) == [(True, None)]


def test_cleaning_plan_has_no_shuffle_or_python_udf(spark, small_data):
    plan = get_physical_plan(clean(read_table(spark, small_data, "listings"), CLEANING))
    assert "Exchange" not in plan and "Python" not in plan


def test_job_reports_duplicates_and_nulled_values_and_overwrites_output(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        output_df = write_clean_table(
            read_table(spark, awkward_data, "listings"), str(tmp_path)
        )
    report = read_report(spark, str(tmp_path))
    [counts] = run_reference_sql(awkward_data, "duplicate_count").to_pylist()
    assert output_df.count() == report.n_written == counts["n_distinct"]
    assert report.n_repeats == counts["n_duplicates"]
    expected = run_reference_sql(awkward_data, "clean_audit").to_pylist()
    assert len(report.nulled) == len(expected) and all(
        vars(count) in expected for count in report.nulled
    )


def test_settings_round_trip_through_json_and_reject_invalid_fields():
    assert from_json(CleaningSettings, to_json(CLEANING)) == CLEANING
    with pytest.raises(ValueError, match="flagz"):
        from_json(CleaningSettings, '{"flagz": []}')
    with pytest.raises(ValueError, match="list"):
        from_json(CleaningSettings, '{"flags": "pileta"}')


def test_normalize_name_lowercases_trims_and_strips_accents(spark):
    names = create_string_df(
        spark, " PEÑA\xa0", "pen\N{COMBINING TILDE}a", "Pẽnǟ", "Ørsted", "Ά"
    )
    assert values(names.select(normalize_name(F.col("x")).alias("x")), "x") == [
        "pena"
    ] * 3 + ["ørsted", "α"]
