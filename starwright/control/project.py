"""Declarative JSON config for a warehouse: its sources, plus each table's SQL query, column lists, owner and SLA.

Queries reference their inputs in braces, as in `SELECT * FROM {orders}`. Inputs are sources or previously
declared tables, and they determine each load's dependencies. See `plans/loads/order_star.json` for a full example.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.control.definitions import (
    DimensionLoad,
    FactLoad,
    MartLoad,
    DimensionReference,
    StagingLoad,
    Transformation,
)
from starwright.control.drops import FileIngestion
from starwright.control.intake import TableIngestion
from starwright.control.registry import register_loads
from starwright.control.rules import MaxLength, Rule, enable_rules, get_enabled_rules
from starwright.operators.actions import ActionCounts
from starwright.operators.specs import DimensionSpec, FactSpec
from starwright.sources.schemas import REGISTRY
from starwright.sources.table import Table
from starwright.storage.warehouse import Snapshot, Transaction, Warehouse

Definition = (
    TableIngestion | FileIngestion | StagingLoad | DimensionLoad | FactLoad | MartLoad
)


class Project:
    """A parsed project config: the `sources` to attach, all `tables` by name, `loads` by procedure name, and `rules`.

    `salt` is used to pseudonymize PII columns. It is not part of the config and is never persisted.
    """

    def __init__(self, config: Mapping, salt: str | None = None) -> None:
        self._salt = salt
        self.sources = [
            Table(f"landing/{name}", **columns)
            for name, columns in config["sources"].items()
        ]
        self.tables = {table.name: table for table in self.sources}
        self.loads: dict[str, Definition] = {}
        self.rules: dict[str, Rule] = {}
        self._registry_entries: list[dict] = []
        for name, entry in config["tables"].items():
            try:
                self._add(name, entry)
            except KeyError as missing_key:
                raise ValueError(
                    f"the declaration of {name} needs {missing_key}"
                ) from None

    @classmethod
    def from_file(cls, path: str | Path, salt: str | None = None) -> Project:
        """Load a project from a JSON config file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")), salt)

    def register(self, warehouse: Warehouse) -> None:
        """Register new loads and enable new rules. Inactive loads remain inactive."""
        Procedure("admin.register_project", self._register).run(
            warehouse, "pkg_registry"
        )

    def _register(self, transaction: Transaction, run_time: datetime) -> ActionCounts:
        project_loads = transaction.read(REGISTRY).filter(
            F.col("sproc_name").isin(*self.loads)
        )
        registered_names = {
            name for (name,) in project_loads.select("sproc_name").distinct().collect()
        }
        if new_entries := [
            entry
            for entry in self._registry_entries
            if entry["sproc_name"] not in registered_names
        ]:
            register_loads(transaction, new_entries)
        if new_rule_names := self.rules.keys() - get_enabled_rules(transaction).keys():
            enable_rules(
                transaction, {name: self.rules[name] for name in new_rule_names}
            )
        return ActionCounts(inserted=len(new_entries))

    def _add(self, name: str, entry: Mapping) -> None:
        query = _get_query_text(entry)
        inputs = {
            alias: table
            for alias, table in self.tables.items()
            if f"{{{alias}}}" in query
        }

        def run_query(snapshot: Snapshot) -> DataFrame:
            return snapshot.spark.sql(
                query,
                **{alias: snapshot.read(table) for alias, table in inputs.items()},
            )

        load = self._define(name, entry, run_query)
        dependencies = {
            *inputs,
            *(
                reference["dimension"]
                for reference in entry.get("references", {}).values()
            ),
        }
        self._registry_entries.append(
            {
                "package_name": f"pkg_{name}",
                "table_type": entry["kind"],
                "table_name": name,
                "sproc_name": f"load_{name}",
                "owner": entry.get("owner"),
                "sla_seconds": entry.get("sla_seconds"),
                "depends_on": sorted(
                    f"pkg_{dep}" for dep in dependencies if f"load_{dep}" in self.loads
                ),
            }
        )
        self.tables[name], self.loads[f"load_{name}"] = load.table, load
        for column, limit in entry.get("max_lengths", {}).items():
            self.rules[f"{name}.{column} of over {limit} characters"] = MaxLength(
                load.table, column, limit
            )

    def _define(self, name: str, entry: Mapping, source: Transformation) -> Definition:
        kind = entry["kind"]
        if kind == "staging":
            return StagingLoad(
                Table(f"staging/{name}", **entry["columns"]), entry["key"], source
            )
        if kind == "mart":
            return MartLoad(Table(f"serving/{name}", **entry["columns"]), source)
        if kind == "files":
            file_options = {
                setting: entry[setting] for setting in ("folder", "formats", "columns")
            }
            return FileIngestion(
                name=name, **file_options, required=entry.get("required", ())
            )
        if kind == "intake":
            return TableIngestion(
                name=name,
                source=source,
                columns=self.tables[entry["source"]].columns,
                look_back=timedelta(hours=entry["look_back_hours"]),
                salt=self._salt,
                **{setting: entry[setting] for setting in ("key", "newest", "mark")},
                **{
                    setting: entry.get(setting, ())
                    for setting in ("required", "tokenised", "masked")
                },
            )
        if kind not in ("dimension", "fact"):
            raise ValueError(
                f"{name} is of kind '{kind}', not staging, intake, files, dimension, fact or mart"
            )
        common = {
            "name": name,
            "key": entry["key"],
            "natural_key": entry["natural_key"],
            "escaped_hashes": True,
        }
        if kind == "dimension":
            spec = DimensionSpec(
                **common, type1=entry.get("type1", {}), type2=entry.get("type2", {})
            )
            return DimensionLoad(spec, source)
        references = [
            DimensionReference(
                self.loads[f"load_{ref['dimension']}"].spec,
                key,
                ref["columns"],
                ref.get("as_of"),
            )
            for key, ref in entry.get("references", {}).items()
        ]
        keys = {reference.key: "bigint" for reference in references}
        spec = FactSpec(
            **common,
            values=entry["values"] | keys,
            derived=tuple(keys),
            months_of=entry.get("months_of"),
        )
        return FactLoad(spec, source, references)


def _get_query_text(entry: Mapping) -> str:
    if entry["kind"] == "files":
        return ""
    if entry["kind"] == "intake":
        return f"SELECT * FROM {{{entry['source']}}}"
    return (
        entry["query"] if isinstance(entry["query"], str) else "\n".join(entry["query"])
    )
