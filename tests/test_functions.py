"""Tests for hashing, masking, strict JSON parsing and timestamp arithmetic. All emails and numbers are synthetic."""

from __future__ import annotations

import random
import re
from datetime import datetime
from decimal import Decimal

import pytest

from starwright.functions.hashing import row_hash, typed_hash
from starwright.functions.payloads import with_json_object
from starwright.functions.privacy import mask_contacts, pseudonymize
from starwright.functions.times import seconds_between
from starwright.sources.files import parse_json_lines
from tests.support.awkward import MALFORMED_JSON, digest
from tests.support.frames import collect_sorted_tuples


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


AMBIGUOUS_PAIRS = [
    (None, "a"),
    ("a", None),
    (None, None),
    ("a|b", "c"),
    ("a", "b|c"),
    ("a\\", "b|c"),
    ("\\N", "a"),
]


def test_row_hash_skips_nulls_and_does_not_escape_by_default(spark):
    expected = [
        digest(*(value for value in pair if value is not None))
        for pair in AMBIGUOUS_PAIRS
    ]
    assert (
        evaluate(spark, row_hash("a", "b"), "a string, b string", AMBIGUOUS_PAIRS)
        == expected
    )


def test_escaped_row_hash_avoids_null_and_delimiter_collisions(spark):
    hashes = evaluate(
        spark, row_hash("a", "b", escaped=True), "a string, b string", AMBIGUOUS_PAIRS
    )
    assert len(set(hashes)) == len(AMBIGUOUS_PAIRS)


@pytest.mark.parametrize(("whole_seconds", "fraction"), [(True, ""), (False, ".999")])
def test_typed_hash_preserves_wall_clock_time_in_dst_gap(
    spark, whole_seconds, fraction
):
    column_types = {"at": "timestamp_ntz", "amount": "decimal(18,2)"}
    row = (datetime(2025, 3, 9, 2, 30, 1, 999000), Decimal("-0.5"))
    hash_expr = typed_hash(column_types, whole_seconds=whole_seconds)
    hashes = evaluate(spark, hash_expr, "at timestamp_ntz, amount decimal(18,2)", [row])
    assert hashes == [digest(f"2025-03-09 02:30:01{fraction}", "-0.50")]


@pytest.mark.parametrize("year", [1960, 2025])
def test_seconds_between_counts_boundaries(spark, year):
    earlier = datetime(year, 1, 1, 0, 0, 0, 900000)
    later = datetime(year, 1, 1, 0, 0, 1, 100000)
    intervals = [(earlier, later), (later, earlier), (earlier, earlier)]
    assert evaluate(
        spark, seconds_between("a", "b"), "a timestamp_ntz, b timestamp_ntz", intervals
    ) == [1, -1, 0]


def test_mask_contacts_matches_reference_regexes_on_random_text(spark):
    rng = random.Random(1)
    fragments = ["a", "@", ".", "+", "-", "_", " ", "é", "1234", "b.c", "+1"]
    texts = ["".join(rng.choices(fragments, k=20)) for _ in range(3000)]
    emails_masked = (
        re.sub(r"[A-Za-z0-9._+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "[email]", text)
        for text in texts
    )
    expected = [
        re.sub(r"\+[0-9]([ -]?[0-9]){7,14}", "[phone]", text) for text in emails_masked
    ]
    assert evaluate(spark, mask_contacts("text"), "text string", zip(texts)) == expected


def test_mask_contacts_handles_very_long_text(spark):
    word = "x" * 500_000
    (masked,) = evaluate(
        spark,
        mask_contacts("text"),
        "text string",
        [(f"{word} ann@{'a.' * 50_000}org",)],
    )
    assert masked == f"{word} [email]"


def test_pseudonymize_normalizes_only_padding_and_ascii_case(spark):
    values = [" Ann ", "ann", "ÄNN", "  ", None]
    expected = [
        digest("salt", "ann"),
        digest("salt", "ann"),
        digest("salt", "Änn"),
        None,
        None,
    ]
    assert (
        evaluate(spark, pseudonymize("text", "salt"), "text string", zip(values))
        == expected
    )


def test_pseudonymize_requires_salt():
    with pytest.raises(ValueError, match="salt"):
        pseudonymize("text", "")


def test_with_json_object_accepts_only_a_single_valid_object(spark):
    valid_json = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"_seal": 1}',
        '{"other": 1e999}',
    ]
    # Intentionally invalid payloads.
    invalid_json = [
        *MALFORMED_JSON,
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{},{"_seal":1}]',
        '{"a": "\n"}',
        '"{}"',
        None,
    ]
    input_df = spark.createDataFrame(zip(valid_json + invalid_json), "text string")
    parsed_df = with_json_object(input_df, "parsed", "text", {"a": "variant"})
    assert collect_sorted_tuples(
        parsed_df.filter("parsed IS NOT NULL"), "text"
    ) == sorted(zip(valid_json))


def test_json_line_numbers_must_be_plain_digits(spark):
    literals = ["0", "7", "-0", "7.0", "7e0", '"7"', "1000000000"]
    fields = '"journal_no": "J-0", "posted_date": "2025-06-01", "amount": "-0.5"'
    lines = [
        (1, index, f'{{{fields}, "line_no": {literal}}}')
        for index, literal in enumerate(literals)
    ]
    parsed_df = parse_json_lines(
        spark.createDataFrame(lines, "arrival_id long, file_line int, text string")
    )
    assert collect_sorted_tuples(
        parsed_df.filter("reason IS NULL"), "file_line", "line_no"
    ) == [(0, 0), (1, 7)]
