"""Persistent constraints that, once enabled, reject any job whose writes would violate them.

Rules are committed with the tables, so they apply to every job regardless of who starts it. Existing data is
already valid, so only the folders a job wrote are checked, and rules on unmodified tables add no overhead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import all_not_null
from starwright.operators.constraints import (
    enforce_constraints,
    find_orphans,
    repeated_keys,
)
from starwright.operators.skew import salted_join
from starwright.sources.table import Table
from starwright.storage.warehouse import Snapshot, Transaction

BOOKMARK = "enabled rules"


@dataclass(frozen=True)
class Unique:
    """Requires a unique `key` across rows matching the SQL predicate `among`. As in SQL, keys with nulls are exempt."""

    table: Table
    key: Sequence[str]
    among: str = "true"

    def faults(self, snapshot: Snapshot) -> DataFrame:
        """Return the key columns of every row with a duplicate key."""
        return self._sharing(self._keys(snapshot.read(self.table)))

    def new_faults(self, transaction: Transaction) -> DataFrame:
        """Return duplicates, checking only the keys written in this transaction."""
        written_keys = self._keys(transaction.written(self.table)).distinct()
        return self._sharing(
            salted_join(
                self._keys(transaction.read(self.table)),
                written_keys,
                self.key,
                "left_semi",
            )
        )

    def _keys(self, df: DataFrame) -> DataFrame:
        return df.filter(self.among).filter(all_not_null(self.key)).select(*self.key)

    def _sharing(self, keys: DataFrame) -> DataFrame:
        return salted_join(keys, repeated_keys(keys, self.key), self.key, "left_semi")


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value of `column` to match a `parent_key` in the `parent` table."""

    table: Table
    column: str
    parent: Table
    parent_key: str

    def faults(self, snapshot: Snapshot) -> DataFrame:
        """Return all orphaned rows."""
        return self._orphans(snapshot.read(self.table), snapshot)

    def new_faults(self, transaction: Transaction) -> DataFrame:
        """Return orphans written in this transaction, or all orphans if a parent key was removed."""
        versions = transaction.start, transaction
        keys_before, keys_after = (
            version.read(self.parent).select(self.parent_key) for version in versions
        )
        if (
            _is_changed(transaction, self.parent)
            and not keys_before.subtract(keys_after).isEmpty()
        ):
            return self.faults(transaction)
        return self._orphans(transaction.written(self.table), transaction)

    def _orphans(self, df: DataFrame, snapshot: Snapshot) -> DataFrame:
        parent_keys = snapshot.read(self.parent).select(
            F.col(self.parent_key).alias(self.column)
        )
        return find_orphans(df.select(self.column), parent_keys, [self.column])


@dataclass(frozen=True)
class MaxLength:
    """Requires strings in `column` to have at most `limit` code points."""

    table: Table
    column: str
    limit: int

    def faults(self, snapshot: Snapshot) -> DataFrame:
        """Return all rows that exceed the length limit."""
        return snapshot.read(self.table).filter(F.length(self.column) > self.limit)

    def new_faults(self, transaction: Transaction) -> DataFrame:
        """Return rows written in this transaction that exceed the length limit."""
        return transaction.written(self.table).filter(
            F.length(self.column) > self.limit
        )


Rule = Unique | ForeignKey | MaxLength


def enable_rules(transaction: Transaction, rules: Mapping[str, Rule]) -> None:
    """Validate all existing rows, then enable the given rules. Raise `ConstraintViolation` if validation fails."""
    _enforce(
        transaction,
        {name: rule.faults(transaction) for name, rule in rules.items()},
        rules.values(),
    )
    serialized = {name: _stored(rule) for name, rule in rules.items()}
    transaction.bookmarks[BOOKMARK] = (
        transaction.bookmarks.get(BOOKMARK, {}) | serialized
    )


def disable_rules(transaction: Transaction, names: Iterable[str]) -> None:
    """Disable the named rules."""
    serialized = transaction.bookmarks.get(BOOKMARK, {})
    transaction.bookmarks[BOOKMARK] = {
        name: serialized[name] for name in serialized.keys() - set(names)
    }


def get_enabled_rules(snapshot: Snapshot) -> dict[str, Rule]:
    """Return the enabled rules, keyed by name."""
    return {
        name: _deserialize_rule(**serialized)
        for name, serialized in snapshot.bookmarks.get(BOOKMARK, {}).items()
    }


def enforce_rules(transaction: Transaction) -> None:
    """Raise `ConstraintViolation` if the transaction's writes violate an enabled rule."""
    affected = {
        name: rule
        for name, rule in get_enabled_rules(transaction).items()
        if any(
            _is_changed(transaction, table) for table in _get_rule_tables(rule).values()
        )
    }
    _enforce(
        transaction,
        {name: rule.new_faults(transaction) for name, rule in affected.items()},
        affected.values(),
    )


def _enforce(
    transaction: Transaction, violations: Mapping[str, DataFrame], rules: Iterable[Rule]
) -> None:
    enforce_constraints(violations)
    # The check is only valid if no concurrent job modifies these tables before this transaction commits.
    for rule in rules:
        for table in _get_rule_tables(rule).values():
            transaction.point(table, transaction.folders(table))


def _is_changed(transaction: Transaction, table: Table) -> bool:
    return transaction.folders(table) != transaction.start.folders(table)


def _get_rule_tables(rule: Rule) -> dict[str, Table]:
    return {
        name: value for name, value in vars(rule).items() if isinstance(value, Table)
    }


def _stored(rule: Rule) -> dict:
    tables = {
        name: [table.path, table.columns]
        for name, table in _get_rule_tables(rule).items()
    }
    settings = {
        field.name: getattr(rule, field.name)
        for field in fields(rule)
        if field.name not in tables
    }
    return {"kind": type(rule).__name__, "tables": tables, "settings": settings}


def _deserialize_rule(
    kind: str, tables: Mapping[str, list], settings: Mapping[str, object]
) -> Rule:
    (rule_class,) = (
        candidate for candidate in Rule.__args__ if candidate.__name__ == kind
    )
    return rule_class(
        **{name: Table(path, **columns) for name, (path, columns) in tables.items()},
        **settings,
    )
