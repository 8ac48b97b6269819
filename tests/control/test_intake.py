"""Tests for declarative table and file ingestion. Email addresses, the salt and malformed records are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from hashlib import sha256
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from starwright.control.audit import Procedure
from starwright.control.intake import DELIVERY_LOG
from starwright.control.project import Project
from starwright.operators.actions import ActionCounts
from starwright.plans.setup import attach
from starwright.storage.filesystem import CHUNK_BYTES, compute_checksums
from tests.support.awkward import digest
from tests.support.faults import outage_when_publishing
from tests.support.frames import collect_sorted_tuples
from tests.support.tables import write_input_tables

VISITS = {
    "sources": {
        "visits": {
            "email": "string",
            "version": "int",
            "seen": "timestamp_ntz",
            "note": "string",
        }
    },
    "tables": {
        "stg_visit": {
            "kind": "intake",
            "source": "visits",
            "key": ["email"],
            "newest": "version",
            "mark": "seen",
            "look_back_hours": 24,
            "required": ["note"],
            "tokenised": ["email"],
            "masked": ["note"],
        }
    },
}


def test_ingestion_is_idempotent_and_stores_no_plaintext_pii(warehouse, tmp_path):
    project = Project(VISITS, salt="test-salt")
    intake = project.loads["load_stg_visit"]

    def ingest_batch(batch_name, *visits):
        rows = [
            {
                "email": "ann@example.org",
                "version": version,
                "seen": datetime(2025, 6, day),
                "note": note,
            }
            for version, day, note in visits
        ]
        attach(
            warehouse,
            write_input_tables(tmp_path / batch_name, {project.sources[0]: rows}),
            project.sources,
        )
        return Procedure("intake", intake).run(warehouse, "pkg").counts

    first_batch = [
        (1, 1, "old"),
        (5, 10, "ask bob@example.org"),
        (5, 10, "ask bob@example.org"),
    ]
    second_batch = [
        (4, 9, "late but older"),
        (6, 8, "to ann@example.org"),
        (7, 11, None),
    ]
    with outage_when_publishing(warehouse, intake.table):
        ingest_batch("stopped", *first_batch)
    counts = [
        ingest_batch("first", *first_batch),
        ingest_batch("second", *second_batch),
        ingest_batch("again", *first_batch, *second_batch),
    ]
    assert counts == [ActionCounts(inserted=1), ActionCounts(), ActionCounts()]

    staged_rows = collect_sorted_tuples(
        warehouse.read(intake.table), "email_token", "version", "note"
    )
    assert staged_rows == [(digest("test-salt", "ann@example.org"), 5, "ask [email]")]
    assert collect_sorted_tuples(
        warehouse.read(intake.quarantine), "version", "reason"
    ) == [(6, "behind_mark"), (7, "incomplete")]
    log_rows = collect_sorted_tuples(
        warehouse.read(DELIVERY_LOG), "delivery", "new_rows", "behind_rows"
    )
    assert log_rows == [(1, 2, 0), (2, 3, 1), (3, 0, 0)]
    parquet_contents = "".join(
        str(pq.read_table(file).to_pylist())
        for file in (tmp_path / "warehouse").rglob("*.parquet")
    )
    assert "example" not in parquet_contents and "test-salt" not in parquet_contents


@pytest.mark.parametrize("whole_bytes", [2**20, 0])
def test_every_file_is_loaded_once_or_reported(warehouse, tmp_path, whole_bytes):
    files = {
        "north/1/a.csv": '﻿note,extra,day\r\n" a, ""b""",x,2025-06-01\r\n"",x,2025-06-02\r\n,x,\r\n',
        "north/2/a.csv": 'day,note\n2025-06-03,"two\nlines"\nsoon,c\n2025-06-04,too,many\n',
        "north/_late/empty.csv": "day,note\n",
        "north/other.csv": "date,note\n2025-06-05,d\n",
        "south/a.json": '{"day": "2025-06-06", "note": 7}\n\n{"day": \n',
        "south/_hidden.json": "{}",
        "stranger/a.csv": "day,note\n",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content.encode())
    layout = {
        "formats": {"north": "csv", "south": "json"},
        "columns": {"day": "date", "note": "string"},
    }
    table_config = {
        "kind": "files",
        "folder": str(tmp_path / "in"),
        "required": ["day"],
        **layout,
    }
    (intake,) = Project(
        {"sources": {}, "tables": {"stg_note": table_config}}
    ).loads.values()
    with patch("starwright.control.drops.WHOLE_FILE_BYTES", whole_bytes):
        assert Procedure("intake", intake).run(warehouse, "pkg").counts == ActionCounts(
            inserted=4
        )
        (tmp_path / "in/south/a.json").write_text("{}")
        assert (
            Procedure("intake", intake).run(warehouse, "pkg").counts == ActionCounts()
        )

    assert collect_sorted_tuples(warehouse.read(intake.table)) == [
        ("north", "1/a.csv", date(2025, 6, 1), ' a, "b"'),
        ("north", "1/a.csv", date(2025, 6, 2), ""),
        ("north", "2/a.csv", date(2025, 6, 3), "two\nlines"),
        ("south", "a.json", date(2025, 6, 6), "7"),
    ]
    assert collect_sorted_tuples(
        warehouse.read(intake.quarantine), "file_name", "reason"
    ) == [
        ("1/a.csv", "missing day"),
        ("2/a.csv", "malformed record"),
        ("2/a.csv", "unreadable day"),
        ("a.json", "malformed record"),
    ]
    manifest_df = warehouse.read(intake.manifest)
    assert manifest_df.count() == len(files) + 1
    reported_files = collect_sorted_tuples(
        manifest_df.filter("status != 'loaded'"), "sender", "file_name"
    )
    assert reported_files == [
        ("north", "other.csv"),
        ("south", "_hidden.json"),
        ("south", "a.json"),
        ("stranger", "a.csv"),
    ]
    checksum = sha256(files["north/2/a.csv"].encode()).hexdigest()
    assert collect_sorted_tuples(
        manifest_df.filter("file_name = '2/a.csv'"), "sha256"
    ) == [(checksum,)]


def test_executors_checksum_raw_bytes_of_multi_chunk_file(spark, tmp_path):
    file, content = tmp_path / "a 100%+#é.json.gz", b"x" * 2 * CHUNK_BYTES + b"end"
    file.write_bytes(content)
    with patch(
        "starwright.storage.filesystem.Location.sha256", side_effect=AssertionError
    ):
        assert compute_checksums(spark, [f"file:{file}"]) == {
            f"file:{file}": sha256(content).hexdigest()
        }


def test_computes_checksum_on_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.json").write_bytes(b"{}")
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.drops.link./in", tmp_path.as_uri()
    )
    path = "viewfs://drops/in/a.json"
    assert compute_checksums(spark, [path]) == {path: sha256(b"{}").hexdigest()}
