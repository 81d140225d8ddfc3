"""Test column expressions against known outputs and the Python standard library."""

import html
import itertools
import json
import random
import re
from datetime import UTC, date, datetime
from html.entities import html5

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    length,
    lit,
    transform,
    unix_micros,
)

from meetmill.functions import dates, durations, filenames, json_values, lists, text
from meetmill.schemas import TEXT, build_struct
from tests.samples import evaluate_expression


def assert_function_outputs(spark, function, cases, input_type=pa.string()):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(
                    spark, function(col("value")), list(cases), input_type
                ),
            )
        )
        == cases
    )


def test_duration_minutes(spark):
    valid_cases = {
        "8 mins": 8,
        "15min": 15,
        "1h 30mins": 90,
        "2H": 120,
        "1 hour 5 min": 65,
        "2147483647min": 2**31 - 1,
    }
    edge_cases = {
        "1h 30m": 60,
        "1.5 mins": 15,
        "30 min 1h": 30,
        "1h2h3min": 62,
        "0" * 40 + "7 min": 7,
    }
    invalid_cases = dict.fromkeys(
        [
            "0 mins",
            "45",
            "1.5h",
            "",
            None,
            "1h 2147483647min",
            "9" * 50 + "h",
            "\N{ARABIC-INDIC DIGIT FIVE} min",
        ]
    )
    assert_function_outputs(
        spark, durations.duration_minutes, valid_cases | edge_cases | invalid_cases
    )
    assert_function_outputs(
        spark,
        lambda value: durations.duration_minutes(value, short_minutes=True),
        {"1h 30M": 90, "1h 30 m": 60, "5m\n": None},
    )


def test_duration_and_clock_labels(spark):
    labels = {
        None: "0 mins",
        59.9: "0 mins",
        60.0: "1 mins",
        3599.0: "59 mins",
        3600.0: "1h 0m",
        7500.0: "2h 5m",
    }
    assert_function_outputs(spark, durations.duration_label, labels, pa.float64())
    assert_function_outputs(
        spark,
        durations.clock_label,
        {0: "00:00", 61_999: "01:01", 7_503_000: "125:03"},
        pa.int64(),
    )


def test_free_form_dates(spark):
    valid_cases = dict.fromkeys(
        ["Jul 1, 2025", "jUL 01, 2025", "2025-7-1", "01/07/2025"], date(2025, 7, 1)
    )
    invalid_cases = dict.fromkeys(
        [
            "soon",
            "Feb 30, 2025",
            "7/13/2025",
            "Jul 001, 2025",
            "0000-1-1",
            "2025-7-1T",
            "n,f 1, 2025",
            None,
        ]
    )
    assert_function_outputs(spark, dates.free_form_date, valid_cases | invalid_cases)


def test_iso_dates_are_parsed_without_timezone_conversion(spark):
    valid_cases = dict.fromkeys(
        [
            "2021-09-06",
            "2021-09-06T23:30:00-03:00",
            "2021-09-06 00:10:00.123456789+14:00",
        ],
        date(2021, 9, 6),
    )
    invalid_cases = dict.fromkeys(
        [
            "2021-9-6",
            "2021-09-06T24:00:00",
            "2021-09-06T",
            "2021-02-29",
            "2021-09-06Z",
            "ontem",
        ]
    )
    assert_function_outputs(spark, dates.iso_local_date, valid_cases | invalid_cases)


def test_iso_timestamps_ignore_session_timezone(spark):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    texts = [
        "2024-03-04",
        "2024-03-04T10:05",
        "2024-03-04 10:05:06.5Z",
        "2024-03-04T23:30:00.123456-0300",
    ]
    timestamps = [
        ts if ts.tzinfo else ts.replace(tzinfo=UTC)
        for ts in map(datetime.fromisoformat, texts)
    ]
    expected_micros = {
        source: round(ts.timestamp() * 1e6) for source, ts in zip(texts, timestamps)
    }
    assert_function_outputs(
        non_utc_session,
        lambda value: unix_micros(dates.parse_iso_timestamp(value)),
        expected_micros | dict.fromkeys(["", "now", "2024", None]),
    )


def test_strip_removes_only_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        text.strip,
        {
            f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b",
            "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        },
    )


def test_tags_and_entities_are_dropped_in_one_pass(spark):
    texts = ["".join(chars) for chars in itertools.product("<>&;a", repeat=5)]
    assert_function_outputs(
        spark,
        text.drop_tags,
        {source: re.sub("<[^>]+>", "", source) for source in texts},
    )
    assert_function_outputs(
        spark,
        text.drop_entities,
        {source: re.sub("&[^;]+;", "", source) for source in texts},
    )
    assert_function_outputs(
        spark,
        lambda value: length(text.drop_entities(text.drop_tags(value))),
        {"& < " * 200_000: 800_000},
    )


def test_decode_entities_matches_html_unescape(spark):
    numeric_entities = [
        "&#65;",
        "&#x41",
        "&#X0001F680;",
        "&#150;",
        "&#x96;",
        "&#0;",
        "&#xD800;",
        "&#99999999999999999999;",
    ]
    edge_cases = [
        "",
        "a & b",
        "&&amp;&",
        "&amp;quot;",
        "&#38;#34;",
        "&unknown;",
        "&#;",
        "&#xZ;",
        "R&D; &quot;x&#34;",
    ]
    texts = [*numeric_entities, *edge_cases, " ".join(f"&{name}" for name in html5)]
    assert_function_outputs(
        spark, text.decode_entities, {source: html.unescape(source) for source in texts}
    )


def test_integer_ids_and_email_domains(spark):
    assert_function_outputs(
        spark,
        text.integer_id,
        {"007": 7, str(2**63 - 1): 2**63 - 1}
        | dict.fromkeys([str(2**63), "+1", " 1", "1\n", "", None]),
    )
    assert_function_outputs(
        spark,
        text.email_domain,
        {"a@X.example": "X.example", "a@b@c": "b", "nobody": "", None: ""},
    )


def test_file_names(spark):
    expected_stems = {
        "Q3: plan/review?": "Q3_ plan_review_ - d - 7",
        "x" * 78 + "???": "x" * 78 + " - d - 7",
    }
    assert_function_outputs(
        spark,
        lambda title: filenames.file_stem(title, lit("d"), lit("7")),
        expected_stems,
    )
    expected_ids = {
        "a - b - 7.html": "7",
        "a - .html": "",
        "7.html": None,
        "a - 7.txt": None,
    }
    assert_function_outputs(
        spark, lambda name: filenames.extract_call_id(name, ".html"), expected_ids
    )


def test_size_labels_round_half_to_even(spark):
    sizes = [
        0,
        1023,
        1024,
        1280,
        1792,
        1024**2 - 1,
        3 * 1024**5,
        *(random.Random(n).randrange(10**n) for n in range(1, 15)),
    ]
    exponents = {size: min(max(size.bit_length() - 1, 0) // 10, 4) for size in sizes}
    labels = {
        size: f"{size / 1024**exponent:.1f} {filenames.SIZE_UNITS[exponent]}"
        for size, exponent in exponents.items()
    }
    assert_function_outputs(spark, filenames.size_label, labels, pa.int64())


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "", None]), max_size=9),
        min_size=20,
        max_size=30,
    )
)
def test_group_consecutive_and_group_by_key(spark, samples):
    value = col("value")
    runs = transform(
        lists.group_consecutive(arrays_zip(value), "value"), lambda run: run["value"]
    )
    actual = evaluate_expression(
        spark,
        array(runs, lists.group_by_key(value, lambda item: item)["items"]),
        samples,
        pa.list_(pa.string()),
    )
    assert actual == [
        [
            [list(run) for _, run in itertools.groupby(items)],
            [[key] * items.count(key) for key in dict.fromkeys(items)],
        ]
        for items in samples
    ]


def parse_json_field(spark, bodies):
    json_values.allow_duplicate_keys(spark)
    df = spark.createDataFrame(pa.table({"body": bodies}))
    parsed_df = df.select(
        json_values.parse_json_strict(col("body"), build_struct(a=TEXT)).alias("json")
    )
    return [
        tuple(row)
        for row in parsed_df.selectExpr(
            "json IS NOT NULL", json_values.cast_to_schema_sql("json.a", TEXT)
        ).collect()
    ]


def test_only_json_strings_and_integers_cast_to_text(spark):
    values = ["x", "", "7", 7, -7, 10**30, 1.0, 1e30, True, None, [], {"b": 1}]
    expected = [
        (True, str(value) if type(value) in (str, int) else None) for value in values
    ]
    assert (
        parse_json_field(spark, [json.dumps({"a": value}) for value in values])
        == expected
    )


@pytest.mark.parametrize("ending", ["x", "]", "}", ",", ',"a"', '{"a":1}', "// note"])
def test_json_with_trailing_content_is_rejected(spark, ending):
    assert parse_json_field(spark, ['{"a":1}' + ending]) == [(False, None)]


def test_json_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    assert parse_json_field(spark, ['{"a":1,"a":2}', '{"A":1}', '\n {"a":1}\n']) == [
        (True, "2"),
        (True, None),
        (True, "1"),
    ]
