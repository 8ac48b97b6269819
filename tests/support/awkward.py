"""Generate small random tables covering the edge cases that the schemas allow.

Values come from low-cardinality pools, so ties, duplicates, cycles and boundary cases are common. Keys are
skewed: the first value in each pool accounts for a third of all rows. All names, addresses, phone numbers
and malformed payloads are synthetic test data.
"""

from __future__ import annotations

import hashlib
import json
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from starwright.plans.ledger import DIM_ACCOUNT, FACT_ENTRY
from starwright.sources import schemas
from starwright.sources.table import Table

GL_STRINGS = [
    "1-1",
    "1001",
    "1-2",
    " 1-2",
    "-",
    "00",
    "",
    "unknown",
    "UNKNOWN",
    "～-1",
    "\U0001f4b0-1",
]
GL_STRINGS += [f"2000-{number}-0" for number in range(20)]
NAMES = [
    "Cash",
    "cash",
    "Cash ",
    "",
    "unknown",
    "a|b",
    "a",
    "Zoë",
    "x" * 256,
    "\U0001f4b0" * 255,
]
EMAILS = ["b|c", "c", "", " ", "Ann@Example.org ", "ann@example.org", "ÄNN@example.org"]
TYPES = ["Expense", "Asset", "expense", "unknown"]
JOURNALS = ["J1", "j1", "J1 ", "", "J1|1", *(f"K{number}" for number in range(15))]
PAYEES = ["P1", "p1", "P2", "P3", "", "UNKNOWN"]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "-0.50", "0.50", "12.00", "-12.00", "9999999999999999.99")
]
MEMOS = [
    "",
    "a@b.c+12345678 x@y",
    "to a.b@c.d.e@f.g, +1 234-567 8901 2345 678",
    "é@a.b\n+1234567",
    "a@b.c._d@e.f",
]
PROCEDURES = ["dbo.a", "dbo.A", "dbo.b", "unknown"]
PACKAGES = [*(f"pkg_{letter}" for letter in "abcdefghijklmnop"), "Manual"]
GUIDS = [f"{{{number}}}" for number in range(150)]
LOGINS = [
    "readers",
    "public",
    "dbo",
    "sys",
    "a]b",
    "o'neil",
    *(f"name{number}" for number in range(24)),
]

BASE_TIMESTAMPS = [
    datetime(2025, 6, 30, 23, 50),
    datetime(2025, 7, 1),
    datetime(2025, 6, 1),
    datetime(2025, 4, 2),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 1, 1),
    datetime(2024, 2, 1),
    datetime(1969, 12, 31, 23, 59, 59),
]
OFFSET_SECONDS = [
    0,
    0,
    0,
    0.001,
    -0.001,
    0.9,
    1.1,
    2,
    600,
    600.001,
    1200,
    7200.5,
    86400,
    86400.001,
    -86400,
]

HEADERS = [
    "journal_no|line_no|gl_string|posted_date|amount|memo",
    "﻿Journal No|LINE-NO|GL String|Posted Date|Amount|Amount",
    "journal_no|line_no|account|posted_date|amount|memo",
    "",
]
FIELD_TEXTS = [
    ["J1", " J2 ", "", "\tJ3"],
    ["1", " 007", "1234567890", "-1", "١"],
    ["1-1", "", " "],
    ["2025-06-01", "2024-02-29", "2025-02-29", "2025-6-1", "0000-01-01", "1582-10-10"],
    ["1.50", "-0", "1.", "1e3", "9999999999999999.99", "1.005"],
    ["memo", "", "a|b", "a\rb"],
]
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "[]",
    '{"items": [',
    "<html>",
    '{"items": []} x',
    "{'items': []}",
    "{}{}",
    "{},{}",
]
OTHER_JSON_VALUES = [None, 7, 1.5, True, [], {}, ["P1"], {"city": "Oslo"}]
MESSAGES = [
    "Error: 2627 Severity: 14 State: 1 Line: -1 Procedure: p MSG: key (7) exists",
    "Error: -1 Severity: -01 State: -0 Line: 999999999 Procedure:  MSG: ",
    "Error: 1 Severity: 2 State: 3 Line: 4 Procedure: a\nb MSG: c MSG: d\n",
    "Error: 1234567890 Severity: 2 State: 3 Line: 4 Procedure: p MSG: x",
    "\nError: 1 Severity: 2 State: 3 Line: 4 Procedure: p MSG: x",
    "",
]


def digest(*values: object) -> str:
    """Return the SHA-256 hash that the warehouse stores for these values."""
    return hashlib.sha256("|".join(map(str, values)).encode()).hexdigest()


def generate_edge_case_tables(seed: int, size: int = 200) -> dict[Table, list[dict]]:
    """Generate rows for every input table. The larger tables have about `size` rows."""
    gen = _EdgeCaseGenerator(seed)
    return {
        schemas.ACCOUNT_FEED: gen.with_copies(
            [gen.extract(record_id) | gen.account() for record_id in range(size)]
        ),
        schemas.ENTRY_FEED: gen.with_copies(
            [gen.extract(record_id) | gen.line() for record_id in range(size)]
        ),
        schemas.STG_ACCOUNT: [
            gen.account() | {"gl_string": key} for key in gen.sample(GL_STRINGS, 25)
        ],
        DIM_ACCOUNT: gen.rows(gen.version, size // 2),
        FACT_ENTRY: gen.rows(gen.entry, size // 2),
        schemas.FILE_ARRIVALS: gen.rows(gen.arrival, size // 2),
        schemas.API_RESPONSES: gen.with_copies(gen.rows(gen.response, size)),
        schemas.REGISTRY: gen.rows(gen.load, 20),
        schemas.AUDIT_LOG: gen.rows(gen.run, size),
        schemas.ERROR_LOG: gen.rows(gen.error, size),
        schemas.PRINCIPALS: [
            gen.principal(principal_id, name)
            for principal_id, name in enumerate(LOGINS, -1)
        ],
        schemas.PERMISSIONS: gen.with_copies([gen.permission() for _ in range(size)]),
        **gen.sales(size),
    }


class _EdgeCaseGenerator(random.Random):
    def pick(self, values: Sequence) -> object:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, values: Sequence) -> object:
        return values[0] if self.random() < 3 / 4 else self.choice(values)

    def maybe(self, values: Sequence) -> object:
        return None if self.random() < 0.1 else self.pick(values)

    def time(self) -> datetime:
        return self.pick(BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def rows(self, row_factory: Callable[[int], dict], count: int) -> list[dict]:
        return [
            row_factory(row_id)
            for row_id in self.sample(range(-3, count + count // 2), count)
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + [self.pick(rows) for _ in range(len(rows) // 2)]
        return self.sample(rows, len(rows))

    def extract(self, record_id: int) -> dict:
        return {
            "source_record_id": record_id,
            "source_record_date": self.time(),
            "landed_datetime": self.time(),
        }

    def account(self) -> dict:
        return {
            "gl_string": self.maybe(GL_STRINGS),
            "account_name": self.maybe(NAMES),
            "owner_email": self.maybe(EMAILS),
            "account_type": self.maybe(TYPES),
            "cost_center": self.maybe([10, -1]),
            "parent_gl_string": self.maybe(GL_STRINGS),
        }

    def line(self) -> dict:
        return {
            "journal_no": self.maybe(JOURNALS),
            "line_no": self.maybe([1, 2, 0, -1]),
            "gl_string": self.maybe(GL_STRINGS),
            "payee_no": self.maybe(PAYEES),
            "posted_datetime": self.maybe([self.time()]),
            "amount": self.maybe(AMOUNTS),
            "memo": self.maybe(MEMOS),
            "entered_by": self.maybe(EMAILS),
        }

    def version(self, surrogate_key: int) -> dict:
        gl_string = self.pick(GL_STRINGS[:-5]).replace("-", "00")
        type1 = {"account_name": self.pick(NAMES), "owner_email": self.pick(EMAILS)}
        type2 = {"account_type": self.pick(TYPES), "cost_center": self.pick([10, -1])}
        return {
            "account_key": surrogate_key,
            "gl_string": gl_string,
            **type1,
            **type2,
            "nk_hash": self.mostly([digest(gl_string), digest("1002")]),
            "type1_hash": self.mostly(
                [digest(*type1.values()), digest(NAMES[0], EMAILS[0])]
            ),
            "type2_hash": self.mostly([digest(*type2.values()), digest(TYPES[0], 10)]),
            "effective_end_datetime": self.choice(
                [datetime(9999, 12, 31), self.time(), self.time()]
            ),
            "is_current": self.random() < 0.4,
            **{
                name: self.time()
                for name in (
                    "effective_start_datetime",
                    "last_updated_datetime",
                    "load_datetime",
                )
            },
        }

    def entry(self, surrogate_key: int) -> dict:
        natural_key = {
            "journal_no": self.pick(JOURNALS),
            "line_no": self.pick([1, 2, 3]),
        }
        gl_string = self.pick(GL_STRINGS).replace("-", "00")
        payee_no = self.pick(PAYEES)
        posted_at = self.time()
        amount = self.choice(AMOUNTS)
        return {
            "gl_entry_key": surrogate_key,
            **natural_key,
            "gl_string": gl_string,
            "account_key": self.pick(range(-1, 100)),
            "payee_no": payee_no,
            "posted_datetime": posted_at,
            "amount": self.mostly([amount, AMOUNTS[1]]),
            "nk_hash": self.mostly([digest(*natural_key.values()), digest("J1", 2)]),
            "update_hash": digest(
                gl_string, payee_no, posted_at.replace(microsecond=0), amount
            ),
            **dict.fromkeys(("last_updated_datetime", "load_datetime"), self.time()),
        }

    def json_text(self, values: Sequence[str]) -> object:
        return self.mostly([self.mostly(values), *OTHER_JSON_VALUES])

    def content(self, channel: str) -> str:
        lines = [self.mostly(HEADERS)] if channel == "sftp" else []
        for _ in range(self.randrange(12)):
            journal, _, account, day, amount, _ = (
                self.json_text(pool) for pool in FIELD_TEXTS
            )
            fields = {
                "journal_no": journal,
                "account": {"gl_string": account},
                "posted_date": day,
                "amount": amount,
            }
            json_line = json.dumps(
                fields | {"line_no": self.mostly([1, 0, -1, "1", 1.0, 10**9])}
            )
            line = (
                "|".join(map(self.mostly, FIELD_TEXTS))
                if channel == "sftp"
                else json_line
            )
            lines.append(self.mostly([line, "\r", *MALFORMED_JSON]))
        return self.pick(["\n", "\r\n"]).join(lines) + self.pick(["\n", "", "\r"])

    def arrival(self, arrival_id: int) -> dict:
        channel = self.choice(["sftp", "blob", "sftp", "blob", "SFTP"])
        content = _EdgeCaseGenerator(self.pick(range(25))).content(channel)
        return {
            "arrival_id": arrival_id,
            "channel": channel,
            "sender": self.pick(["north", "North"]),
            "file_name": self.pick([f"{letter}.txt" for letter in "abcdefgh"]),
            "arrived_datetime": self.time(),
            "declared_sha256": self.maybe(
                [digest(content), digest(content).upper(), digest(content) + " "]
            ),
            "declared_rows": self.maybe(range(8)),
            "content": content,
        }

    def payee(self) -> object:
        address = {
            "city": self.json_text(["Oslo", ""]),
            "country": self.json_text([self.choice(["NO", "no", "SE"])]),
        }
        fields = {
            "payee_no": self.json_text([self.choice([*PAYEES, *JOURNALS])]),
            "name": self.json_text(NAMES),
            "email": self.json_text([self.choice(EMAILS)]),
            "phone": self.json_text(["+1 555 0100"]),
            "address": self.mostly([address, "Oslo", *OTHER_JSON_VALUES]),
            "Name": "other",
        }
        return self.mostly(
            [dict(self.sample(list(fields.items()), 5)), "P1", *OTHER_JSON_VALUES]
        )

    def response(self, response_id: int) -> dict:
        items = self.mostly(
            [[self.payee() for _ in range(self.randrange(5))], "[]", *OTHER_JSON_VALUES]
        )
        return {
            "response_id": response_id,
            "sync_id": self.pick(range(20)),
            "page_no": self.pick([1, 2, 3, 5, 0]),
            "request_id": self.maybe(JOURNALS),
            "requested_datetime": self.time(),
            "http_status": self.maybe([200, 200, 429, 500]),
            "retry_after_seconds": self.maybe([2, 0, 600]),
            "total_pages": self.mostly([None, 1, 2, 0]),
            "body": self.mostly(
                [
                    json.dumps({self.mostly(["items", "Items"]): items}),
                    None,
                    *MALFORMED_JSON,
                ]
            ),
        }

    def load(self, config_id: int) -> dict:
        return {
            "etl_config_id": config_id,
            "package_name": self.choice([None, *PACKAGES]),
            "table_name": self.maybe(
                [schemas.ENTRY_FEED.name, schemas.ACCOUNT_FEED.name, *JOURNALS]
            ),
            "sproc_name": self.maybe([*PROCEDURES, "dbo.silent"]),
            "is_active": self.maybe([True, True, False]),
            "source_record_date": self.maybe([self.time()]),
            "source_record_id": self.maybe([100, 0]),
            "owner": self.maybe(["finance", "sales", "unknown"]),
            "sla_seconds": self.maybe([1, 0, 600]),
            "depends_on": self.maybe(
                [self.choices([None, *PACKAGES], k=self.randrange(4))]
            ),
        }

    def run(self, audit_id: int) -> dict:
        start = self.time()
        return {
            "etl_audit_id": audit_id,
            "packagename": self.pick(PACKAGES[::-1]),
            "machinename": self.mostly(["one", "two"]),
            "package_id": self.pick(range(-1, 30)),
            "sproc_name": self.pick(PROCEDURES),
            "userid": self.pick(["etl", "ETL", "ann"]),
            "execution_guid": self.choice(GUIDS),
            "end_time": self.maybe(
                [start + timedelta(seconds=self.choice(OFFSET_SECONDS))]
            ),
            "status": self.mostly([None, "Cancelled"]),
            **dict.fromkeys(
                ("start_time", "created_datetime", "modified_datetime"), start
            ),
            **{
                name: self.pick([None, 0, 1, 10, 100, 2**31 - 1])
                for name in ("insert_count", "update_count")
            },
            **{
                name: self.pick([None, 0])
                for name in ("error_count", "duration_seconds")
            },
        }

    def error(self, error_log_id: int) -> dict:
        return {
            "etl_error_log_id": error_log_id,
            "error_id": 100000,
            "execution_guid": self.maybe(GUIDS[:70]),
            "object_name": self.maybe(PROCEDURES),
            "packagename": self.maybe(PACKAGES),
            "server_name": self.maybe(["one", "unknown"]),
            "error_message": self.maybe(MESSAGES),
            "logged_datetime": self.time(),
        }

    def principal(self, principal_id: int, name: str) -> dict:
        roles = self.maybe(
            [[self.maybe([*LOGINS, "dropped"]) for _ in range(self.randrange(5))]]
        )
        return {
            "principal_id": principal_id,
            "name": name,
            "type": self.pick("RRRSUGE"),
            "member_of": roles,
        }

    def permission(self) -> dict:
        return {
            "grantee_principal_id": self.pick(range(-1, 32)),
            "class_desc": self.pick(["OBJECT_OR_COLUMN", "SCHEMA", "DATABASE", "TYPE"]),
            "major_id": self.pick([1, -5]),
            "minor_id": self.pick([0, 2]),
            "permission_name": self.pick(["SELECT", "UPDATE", "CONNECT"]),
            "state": self.pick("GWDR"),
            **{
                name: self.maybe(["dbo", "a]b", ""])
                for name in ("schema_name", "object_name", "column_name")
            },
        }

    def sales(self, size: int) -> dict[Table, list[dict]]:
        keys = range(-1, 12)

        def generate_rows(table: Table) -> list[dict]:
            key_col, *other_cols = table.columns
            ids = (
                self.choices(keys, k=size)
                if table is schemas.LINEITEM
                else self.sample(keys, 11)
            )
            pools = {
                "string": NAMES,
                "double": [0.25, 0.0, 8.0],
                "timestamp_ntz": BASE_TIMESTAMPS,
                "int": keys,
                "bigint": keys,
            }
            return [
                {key_col: key}
                | {name: self.maybe(pools[table.columns[name]]) for name in other_cols}
                for key in ids
            ]

        dimensions = (
            schemas.REGION,
            schemas.NATION,
            schemas.CUSTOMER,
            schemas.SUPPLIER,
            schemas.PART,
        )
        return {
            table: generate_rows(table)
            for table in (*dimensions, schemas.ORDERS, schemas.LINEITEM)
        }
