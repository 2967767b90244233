"""Tests for time, device, location and category features, using hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.casing import lower, upper
from sessionlens.functions.geography import classify_city_size
from sessionlens.functions.labels import one_hot_encode_label
from sessionlens.operators import imputation, times
from sessionlens.operators.cleaning import normalize_text
from sessionlens.operators.features import FEATURES, FeatureBuilder, with_device_tags
from sessionlens.operators.places import build_place_lookup, with_place_tags
from sessionlens.operators.times import MOSCOW_CLOCK, SessionClock
from sessionlens.schemas import SETTLEMENTS_SCHEMA
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.made_up import make_df, make_settlement_rows, sessions

# created, shift -> hour, day, month, weekday, days to weekend, three school flags, time of day
LOCAL_TIMES = [
    ("2021-08-31 23:30:00", "MSK+2", 1, 1, 9, 2, 3, 1, 1, 0, "ночь"),
    ("2021-09-01 00:30:00", "MSK-1", 23, 31, 8, 1, 4, 0, 0, 1, "поздний_вечер"),
    ("2021-08-25 05:00:00", "MSK", 5, 25, 8, 2, 3, 0, 0, 1, "раннее_утро"),
    ("2021-08-24 08:00:00", "MSK", 8, 24, 8, 1, 4, 0, 0, 0, "утро"),
    ("2021-07-03 11:00:00", "MSK", 11, 3, 7, 5, 0, 0, 0, 0, "день"),
    ("2021-07-04 09:00:00", "MSK+9", 18, 4, 7, 6, 0, 0, 0, 0, "вечер"),
    ("2021-05-31 11:00:00", "MSK+10", 21, 31, 5, 0, 5, 1, 0, 0, "поздний_вечер"),
    ("2021-03-14 01:30:00", "MSK+1", 2, 14, 3, 6, 0, 1, 0, 0, "ночь"),
    ("1970-01-01 00:30:00", "MSK-1", 23, 31, 12, 2, 3, 1, 0, 0, "поздний_вечер"),
    ("1970-01-01 03:00:00", "MSK", *[None] * 8, ""),
    ("0000-01-01 03:00:00", "MSK", *[None] * 8, ""),
    ("2021-07-03 11:00:00", None, *[None] * 8, ""),
    (None, "MSK", *[None] * 8, ""),
]

# os, osv -> digits, number, age
DEVICES = [
    ("android", "6.0.1", "601", 6.0, "old_phone"),
    ("android", "7.0", "7", 7.0, "medium_phone"),
    ("Android", "8.1.0", "81", 8.01, "medium_phone"),
    ("android", "08.01", "0801", 8.01, "medium_phone"),
    ("android", " 9", "9", 9.0, "new_phone"),
    ("android", "10.0", "1", 10.0, "new_phone"),
    ("android", "9.x", "9", -10.0, "old_phone"),
    ("android", "11.", "11", -10.0, "old_phone"),
    ("android", "unknown", "", -10.0, "old_phone"),
    ("android", None, None, -10.0, "old_phone"),
    ("iOS", "9.3.5", "935", 9.03, "old_phone"),
    ("iOS", "10.2", "102", 10.02, "medium_phone"),
    ("iOS", "10.3", "103", 10.03, "new_phone"),
    ("other", "12", "12", 12.0, None),
]


def test_local_time_features_and_tags(spark):
    sessions_df = make_df(
        spark, sessions(*({"created": row[0], "shift": row[1]} for row in LOCAL_TIMES))
    )
    feature_names = (
        "hour day month weekday days_to_weekend is_academic_year is_first_september"
        " is_week_before_first_september time_of_day_tag"
    )
    tagged_df = times.with_time_tags(times.with_time_features(sessions_df))
    columns = (f"loc_{name}" for name in feature_names.split())
    assert_rows_equal(tagged_df.select("created", "shift", *columns), LOCAL_TIMES)


def test_clock_supports_custom_columns_format_and_default_timezone(spark):
    sessions_df = spark.createDataFrame(
        [
            ("14.03.2021 02:30", None),
            ("14.03.2021 02:30", "MSK-1"),
            ("31.09.2021 10:00", "MSK"),
        ],
        "at string, zone string",
    )
    clock = SessionClock(
        time_column="at",
        shift_column="zone",
        missing_shift="MSK+3",
        time_format="dd.MM.yyyy HH:mm",
    )
    assert_rows_equal(
        times.with_local_time(sessions_df, clock).select("shift_filled", "loc_time"),
        [
            (True, datetime(2021, 3, 14, 5, 30)),
            (False, datetime(2021, 3, 14, 1, 30)),
            (False, None),
        ],
    )


def test_time_tags_support_custom_selection_and_labels(spark):
    sessions_df = make_df(
        spark, sessions({}, {"created": "2021-06-07 03:00:00"}, {"created": None})
    )
    tags = ["month", "is_night"]
    labels = {"month": {7: "July"}, "is_night": {0: "", 1: "dark"}}
    time_features_df = times.with_time_features(sessions_df, MOSCOW_CLOCK)
    tagged_df = times.with_time_tags(time_features_df, MOSCOW_CLOCK, tags, labels)
    expected = [("July", ""), ("6", "dark"), ("", "")]
    assert_rows_equal(tagged_df.select(*MOSCOW_CLOCK.tag_names(tags)), expected)


def test_parses_os_version_and_classifies_device_age(spark):
    sessions_df = make_df(
        spark, sessions(*({"os": row[0], "osv": row[1]} for row in DEVICES))
    )
    tagged_df = normalize_text(with_device_tags(sessions_df), columns=["bundle"])
    assert_rows_equal(
        tagged_df.select("os", "osv", "osv_digits", "osv_num", "new_phone"), DEVICES
    )


def test_normalize_text_is_idempotent(spark):
    normalized_df = normalize_text(
        make_df(spark, sessions({"city": "straße ё", "osv": "10.0"}, {"os": None}))
    )
    assert to_sorted_rows(normalize_text(normalized_df)) == to_sorted_rows(
        normalized_df
    )
    assert normalized_df.first().city == "STRASSE Ё"


def test_case_conversion_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    converted_df = make_df(spark, sessions({"city": "iI ё"})).select(
        upper("city"), lower("city")
    )
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert_rows_equal(converted_df, [("II Ё", "ii ё")])
    finally:
        locale.setDefault(original_locale)


def test_city_size_lower_bounds_are_exclusive(spark):
    cases = [
        (None, "unknown city"),
        (0, "small city"),
        (60_000, "small city"),
        (60_001, "medium city"),
        (1_000_000, "medium city"),
        (1_000_001, "big city"),
        (5_000_000, "big city"),
        (5_000_001, "very big city"),
    ]
    cities_df = spark.createDataFrame([case[:1] for case in cases], "population bigint")
    assert_rows_equal(
        cities_df.withColumn("size", classify_city_size(F.col("population"))), cases
    )


def test_place_lookup_merges_districts_and_case_variants(spark):
    sessions_df = make_df(
        spark, sessions({"city": "ЁЛКИНО"}, {"city": "Пустой"}, {"city": "Елкино"})
    )
    tagged_df = with_place_tags(
        sessions_df,
        build_place_lookup(make_df(spark, make_settlement_rows(), SETTLEMENTS_SCHEMA)),
    )
    assert_rows_equal(
        tagged_df.select(
            "session_id", "population", "type_city", "size_city", "latitude_dd"
        ),
        [
            (1, 60_001, "с", "medium city", 60.0),
            (2, 0, None, "small city", None),
            (3, None, None, "unknown city", None),
        ],
    )


@pytest.mark.parametrize(
    ("with_other_log", "from_other_log"), [(False, None), (True, "Z")]
)
def test_imputes_only_nulls_and_breaks_ties_by_lowest_value(
    spark, with_other_log, from_other_log
):
    categories_by_bundle = {"a": "XxY-", "b": "YX-", "c": "--", "d": "-", None: "X-"}
    overrides = [
        {"bundle": bundle, "gamecategory": None if category == "-" else category}
        for bundle, categories in categories_by_bundle.items()
        for category in categories
    ]
    sessions_df = make_df(spark, sessions(*overrides))
    other_df = make_df(spark, sessions({"bundle": "D", "gamecategory": "z"}))
    modes = imputation.fit_modes(
        [sessions_df, other_df] if with_other_log else [sessions_df]
    )
    imputed_df = imputation.impute(sessions_df, imputation.mode_lookup(modes)).orderBy(
        "session_id"
    )
    expected = [*"XXYX", *"YXX", None, None, from_other_log, "X", None]
    assert [row.gamecategory for row in imputed_df.collect()] == expected


def test_labeled_and_unlabeled_sessions_get_same_features(spark):
    sessions_df = make_df(
        spark, sessions({}, {"gamecategory": None, "osv": None}, {"shift": "?"})
    )
    builder = FeatureBuilder.of(
        imputation.fit_modes([sessions_df]),
        make_df(spark, make_settlement_rows(), SETTLEMENTS_SCHEMA),
    )
    unlabeled_df = builder.features(sessions_df.drop("segment"))
    assert unlabeled_df.columns == ["session_id", *FEATURES] and len(FEATURES) == 36
    assert to_sorted_rows(unlabeled_df) == to_sorted_rows(
        builder.features(sessions_df).drop("segment")
    )


def test_examples_are_deduplicated_on_label_and_all_features(spark):
    duplicates = [
        {},
        {"bundle": "COM.ACME.BLOCKS"},
        {"created": "2021-07-03 11:00:59"},
        {"gamecategory": None},
    ]
    sessions_df = make_df(
        spark,
        sessions(*duplicates, {"segment": 2}, {"osv": "10.0.1"}, {"segment": None}),
    )
    builder = FeatureBuilder.of(
        imputation.fit_modes([sessions_df]),
        make_df(spark, make_settlement_rows(), SETTLEMENTS_SCHEMA),
    )
    examples_df = builder.examples(sessions_df).select(
        "session_id", "n_copies", *one_hot_encode_label()
    )
    assert_rows_equal(
        examples_df,
        [(1, 4, 1, 0, 0, 0, 0), (5, 1, 0, 1, 0, 0, 0), (6, 1, 1, 0, 0, 0, 0)],
    )
