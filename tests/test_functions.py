"""Tests for column expressions: JSON validation, timestamps, file names, curves and classification."""

import json
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unix_seconds

from tests.helpers import parse_timestamp, make_df
from viewlake.functions import curves, file_names, json_text, metrics, times
from viewlake.schemas import CURVE_PAYLOAD_SCHEMA, CURVES, MEDIA

# Synthetic edge cases, including malformed JSON and strings with multiple top-level values.
TRICKY_JSON = [
    *(
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "{}",
        " {}\n",
        "[]",
        "[{}]",
        "[{}, null]",
        "[[]]",
        "[{}, 1]",
    ),
    *(
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        "[{}]]",
        "[{}],[{}]",
        "1,2",
        "{",
        "[{}",
        '{"a": 1,}',
    ),
    *(
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": [1, x]}',
        '{"a": "\t"}',
        "﻿{}",
        '[""]',
    ),
    *(
        '{"a": 1, "a": 2}',
        '{"_seal": "x"}',
        '[{"_seal": []}]',
        '{},{"_seal": 0}]',
        None,
    ),
]
json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-9, 9) | st.text('a"\\é', max_size=2),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from("ab"), children),
)


@st.composite
def damaged_json(draw):
    text = json.dumps(draw(json_values))
    start = draw(st.integers(0, len(text)))
    end = draw(st.integers(start, min(start + 2, len(text))))
    return text[:start] + draw(st.sampled_from(["", *'[]{},:" '])) + text[end:]


def evaluate_columns(spark, schema, records, *columns):
    """Evaluate the column expressions for each record and return the results in input order."""
    records = [record if isinstance(record, tuple) else (record,) for record in records]
    results = make_df(spark, schema, records).select(*columns).collect()
    return [tuple(row) if len(row) > 1 else row[0] for row in results]


def classify_json(text):
    """Parse `text` as strict JSON and return (is_valid, is_object, is_array, is_record_array)."""
    try:
        value = json.loads(text, parse_constant=int)
    except (ValueError, TypeError):
        return (False, False, False, False)
    is_list = isinstance(value, list)
    return (
        True,
        type(value) is dict,
        is_list,
        is_list and all(type(v) is dict for v in value),
    )


@settings(max_examples=8, deadline=None, derandomize=True)
@given(damaged=st.lists(damaged_json(), min_size=20, max_size=60))
def test_json_validation_matches_strict_parser(spark, damaged):
    texts = TRICKY_JSON + damaged
    checks = (json_text.is_object, json_text.is_array, json_text.is_record_array)
    columns = [
        json_text.parse_value("text").isNotNull(),
        *(check("text") for check in checks),
    ]
    actual = evaluate_columns(spark, "text string", texts, *columns)
    assert dict(zip(texts, actual)) == {text: classify_json(text) for text in texts}


@pytest.mark.parametrize(
    ("left", "right", "same"),
    [
        ('{"a": 1, "b": {"c": 2, "d": 3}}', '{"b":{"d":3,"c":2},"a":1}', True),
        ('{"a": [1, 0, 0.50]}', '{"a": [1.0, -0.0, 0.5]}', True),
        ('{"a": [100, 0.00001, 12000000]}', '{"a": [1e2, 1e-05, 1.2E7]}', True),
        ('{"a": "é"}', '{"a": "\\u00e9"}', True),
        ('{"a": 1, "a": 2}', '{"a": 2}', True),
        ('{"a": [1, 2]}', '{"a": [2, 1]}', False),
        ('{"a": null}', "{}", False),
        ('{"a": 1}', '{"a": "1"}', False),
        ('{"a": 1}', '{"a": true}', False),
        ('{"a": "x\\",1.0,"}', '{"a": "x\\",1,"}', False),
        ('{"a": 1e-30}', '{"a": 0}', False),
        ('{"a": 9007199254740993}', '{"a": 9007199254740992}', False),
    ],
)
def test_fingerprints_compare_decoded_values(spark, left, right, same):
    digests = evaluate_columns(
        spark, "text string", [left, right], json_text.object_fingerprint("text")
    )
    assert None not in digests and (digests[0] == digests[1]) == same


@pytest.mark.parametrize(
    "text",
    [
        """'{"a":[' || repeat('"' || repeat('x', 1000000) || '",', 135 + id) || '0]}'""",
        """repeat('{"a":', 1500 + id) || '0' || repeat('}', 1500)""",
    ],
    ids=["too large", "too deep"],
)
def test_json_exceeding_variant_limits_raises_error_identifying_payload(spark, text):
    payload_df = spark.range(1).selectExpr(f"{text} AS text")
    with pytest.raises(Exception, match="too large or too deep to decode: media m1"):
        payload_df.select(
            json_text.object_fingerprint("text", lit("media m1"))
        ).collect()


def test_split_json_array_preserves_raw_record_text(spark):
    records = [
        '{"a": 1e400, "b": [{}, {"c": "}\\"{"}]}',
        "{ }",
        '{"é": 0.1234567890123456789012}',
    ]
    texts = [" [\n" + " ,\t".join(records) + " ] ", "[]"]
    assert evaluate_columns(
        spark, "text string", texts, json_text.split_json_array("text")
    ) == [records, []]


def test_parse_instant_ignores_session_time_zone(spark):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    texts = [
        f"2025-07-04T{time}" for time in ("12:00:00Z ", "12:00:00", "14:00:00+02:00")
    ]
    epoch_seconds = evaluate_columns(
        pacific_session, "text string", texts, unix_seconds(times.parse_instant("text"))
    )
    assert epoch_seconds == [parse_timestamp("2025-07-04T12:00:00Z").timestamp()] * 3


def test_fingerprint_is_non_null_only_for_json_objects(spark):
    digests = evaluate_columns(
        spark, "text string", TRICKY_JSON, json_text.object_fingerprint("text")
    )
    assert [digest is not None for digest in digests] == [
        classify_json(t)[1] for t in TRICKY_JSON
    ]


def test_decode_nulls_only_mistyped_fields(spark):
    texts = [
        '{"engagement": "0.5", "engagement_data": [1, "2", [3]], "rewatch_data": [4, null]}',
        '{"engagement_data": {"engagement": 9}, "rewatch_data": [1.0], "engagement": 1}',
        '{"engagement": "NaN"}',
    ]
    assert evaluate_columns(
        spark, "text string", texts, json_text.decode("text", CURVE_PAYLOAD_SCHEMA)
    ) == [
        (None, None, [4, None]),
        (1.0, None, None),
        (None, None, None),
    ]


def test_parse_instant_accepts_only_full_iso_timestamps(spark):
    expected = {
        "2024-01-05T23:30:00-08:00": parse_timestamp("2024-01-06 07:30"),
        "2024-01-05T23:30:00+0530": parse_timestamp("2024-01-05 18:00"),
        " 2024-01-05T23:30:00.250Z ": parse_timestamp("2024-01-05 23:30:00.25"),
        "2024-01-05T23:30:00": parse_timestamp("2024-01-05 23:30"),
        **dict.fromkeys(
            ["junk", "", None, "2024", "2024-01-05", "2024-02-30T00:00:00Z"]
        ),
        **dict.fromkeys(
            ["2024-01-05T24:00:00Z", "2024-01-05T23:30:00Zulu", "T23:30:00"]
        ),
    }
    actual = evaluate_columns(
        spark, "text string", expected, times.parse_instant("text")
    )
    assert dict(zip(expected, actual)) == expected


def test_run_stamp_uses_local_time_across_dst_transition(spark):
    instants = [
        parse_timestamp("2024-01-05 03:00"),
        parse_timestamp("2025-11-02 08:30"),
        parse_timestamp("2025-11-02 09:30"),
    ]
    assert evaluate_columns(spark, "at timestamp", instants, times.run_stamp("at")) == [
        "20240104_190000",
        "20251102_013000",
        "20251102_013000",
    ]


def test_media_id_and_snapshot_ts_are_parsed_from_file_name_only(spark):
    expected = {
        "media_x_y/media_ab_cd_20240105_081500.json": (
            "ab_cd",
            parse_timestamp("2024-01-05 08:15"),
        ),
        "media_a_20250309_023000.json": ("a", parse_timestamp("2025-03-09 02:30")),
        "media_a_20240230_081500.json": ("a", None),
        "media_a_20240105_240000.json": ("a", None),
        "media__20240105_081500.json": ("", None),
        "Media_a_20240105_081500.json": ("", None),
        "media_a_20240105_081500.json\n": ("", None),
        "media_a_20240105_081500.json/x": ("", None),
    }
    columns = file_names.file_media_id("path", MEDIA), file_names.file_snapshot_ts(
        "path", MEDIA
    )
    assert (
        dict(zip(expected, evaluate_columns(spark, "path string", expected, *columns)))
        == expected
    )


def test_file_names_round_trip(spark):
    run_stamp = lit("20251001_120000")
    snapshot_path = file_names.snapshot_path(CURVES, "id", run_stamp)
    columns = (
        file_names.file_media_id(snapshot_path, CURVES),
        file_names.folder_name(snapshot_path),
        file_names.declared_record_count(file_names.batch_path(run_stamp, "size")),
    )
    assert evaluate_columns(
        spark, "id string, size bigint", [("a_b", 12)], *columns
    ) == [("a_b", "raw-data/media_engagement", 12)]


def test_curve_totals(spark):
    cases = [
        ([10, 8, 3], [2, 1, 0]),
        ([4, 2], [1]),
        ([5], [7, 8]),
        ([6, None], None),
        ([], [1]),
    ]
    totals = curves.curve_totals("views", "again")
    assert evaluate_columns(
        spark, "views array<bigint>, again array<bigint>", cases, *totals
    ) == [
        (3, 21, 3, 7.0),
        (2, 6, 1, 3.0),
        (1, 5, 7, 5.0),
        (2, 6, None, 6.0),
        (None, None, None, None),
    ]


def test_media_classification_boundary_values(spark):
    expected = {
        (1001, 0.21, 500.0): ("High", "High", "High Engagement"),
        (1001, 0.2, 499.9): ("High", "Medium", "Low Engagement"),
        (1000, 0.9, 100.0): ("High", "Medium", "Medium Engagement"),
        (500, 0.1, 99.9): ("Medium", "Low", "Medium Engagement"),
        (499, 0.099, 0.0): ("Low", "Low", "Low Engagement"),
        (700, None, None): ("Low", "Low", "Medium Engagement"),
        (None, 0.5, 600.0): ("High", "High", "Low Engagement"),
        (2000, math.nan, 1.0): ("High", "Low", "Low Engagement"),
    }
    columns = (
        metrics.play_rate_class(col("rate")),
        metrics.hours_class(col("hours")),
        metrics.engagement_class(col("plays"), col("rate")),
    )
    actual = evaluate_columns(
        spark, "plays bigint, rate double, hours double", expected, *columns
    )
    assert actual == list(expected.values())


def test_visitor_segmentation_boundary_values(spark):
    expected = {
        (parse_timestamp("2024-01-24 00:00"), 3, 2): (7, 5, "Frequent", "Active"),
        (parse_timestamp("2024-01-23 23:59"), 2, 1): (8, 3, "Occasional", "Infrequent"),
        (parse_timestamp("2024-01-23 12:00"), 1, 1): (8, 2, "Occasional", "Dormant"),
        (parse_timestamp("2024-02-02 12:00"), 1, 0): (-2, 1, "Rare", "Active"),
        (None, 4, 0): (None, 4, "Occasional", "Infrequent"),
        (parse_timestamp("2024-01-01 12:00"), None, 9): (30, None, "Rare", "Dormant"),
    }
    recency = metrics.recency_days("seen", date(2024, 1, 31))
    frequency = metrics.frequency("loads", "plays")
    columns = (
        recency,
        frequency,
        metrics.visitor_segment(frequency),
        metrics.rf_segment(recency, frequency),
    )
    actual = evaluate_columns(
        spark, "seen timestamp, loads bigint, plays bigint", expected, *columns
    )
    assert actual == list(expected.values())
