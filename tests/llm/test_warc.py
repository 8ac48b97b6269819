"""Tests for WARC round trips across arbitrary splits. Pages are synthetic, and some files are deliberately corrupt."""

from __future__ import annotations

import gzip
import io
import random
from hashlib import sha1

import pytest
from pyspark import TaskContext

from starwright.catalog import get_reference_sql
from starwright.llm.queries import archive_round_trip
from starwright.llm.tables import PAGES
from starwright.llm.warc import key_from_record_id, read_warc, write_warc
from starwright.llm.warc_records import (
    GZIP_MAGIC,
    CorruptArchiveError,
    pack_record,
    read_records_in_range,
)
from tests.llm.samples import create_stored_df, with_clashing_columns
from tests.support.comparison import assert_matches_sql
from tests.support.frames import collect_sorted_tuples
from tests.support.tables import write_input_tables


def build_archive(blocks, level=0):
    return b"".join(
        pack_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_in_ranges(content, length):
    splits = (
        read_records_in_range(io.BytesIO(content), offset, offset + length)
        for offset in range(0, len(content), length)
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("length", [1, 2, 97, 10**6])
def test_each_record_is_read_once_despite_false_record_boundaries(length):
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"WARC/1.1 but no record"),
        build_archive([b"in", b"ner"]),
        b"last\r\n\r\n",
    ]
    assert read_in_ranges(build_archive(blocks), length) == blocks


def test_large_nested_archive_is_read_as_single_record():
    rng = random.Random(1)
    blocks = [
        b"first",
        build_archive([rng.randbytes(3000) for _ in range(500)], level=6),
        b"last",
    ]
    assert read_in_ranges(build_archive(blocks), 50_000) == blocks


@pytest.mark.parametrize("length", [40, 333, 10**6])
@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-3],
        lambda data: data[:700] + data[705:],
        lambda data: b"x" + data,
    ],
)
def test_corrupt_archive_raises_error(length, damage):
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(damage(build_archive([b"some text"] * 20)), length)


def test_edge_case_rows_round_trip_with_small_splits(spark, tmp_path, either_size):
    page, long_page = "é" * 500, "long " * 700_000
    rows = [
        (None, None, page),
        (1, "http://a/\r\nb", page),
        *[(2, "u", page)] * 2,
        (3, "", None),
        (4, "u", long_page),
    ]
    rows += [(page_id, "u", page[1:] + "x") for page_id in (5, 6)]
    output_dir = str(tmp_path / "an archive%41")
    write_warc(
        with_clashing_columns(
            create_stored_df(spark, rows, PAGES.ddl), "id", "digest", "first"
        ),
        output_dir,
    )
    records_df = read_warc(spark, output_dir, range_bytes=200)
    actual = collect_sorted_tuples(
        records_df,
        key_from_record_id("record_id"),
        "url",
        "record_type",
        key_from_record_id("refers_to"),
        "payload",
    )
    assert actual == [
        (None, None, "revisit", "2", b""),
        ("1", "http://a/%0D%0Ab", "revisit", "2", b""),
        *[("2", "u", "response", None, page.encode())] * 2,
        *(
            (str(page_id), url, "response", None, (html or "").encode())
            for page_id, url, html in rows[4:]
        ),
    ]
    assert (
        records_df.filter(
            records_df.payload_digest == sha1(page.encode()).hexdigest()
        ).count()
        == 4
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "an archive%41").glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(create_stored_df(spark, rows, PAGES.ddl), output_dir)


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    flaky_df = spark.range(30_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    write_warc(
        flaky_df.selectExpr("id AS page_id", "'u' AS url", "string(id) AS html"),
        str(tmp_path / "out"),
    )
    assert collect_sorted_tuples(
        read_warc(spark, str(tmp_path / "out")),
        key_from_record_id("record_id").cast("int"),
    ) == list(zip(range(30_000)))


@pytest.mark.parametrize(
    "pages", [[], [None, "", *["x" * 999] * 2, *["y" * 1000] * 3, "z" * 1000]]
)
def test_round_trip_matches_reference_sql(spark, tmp_path, pages):
    data_dir = write_input_tables(
        tmp_path,
        {PAGES: [{"page_id": -i, "html": html} for i, html in enumerate(pages)]},
    )
    assert_matches_sql(
        archive_round_trip(spark, data_dir),
        get_reference_sql(archive_round_trip),
        data_dir,
    )


def test_round_trip_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        archive_round_trip(spark, sample_dir),
        get_reference_sql(archive_round_trip),
        sample_dir,
    )
