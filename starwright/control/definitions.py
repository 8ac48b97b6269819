"""Declarative loads, defined by a transformation and lists of columns.

Each is a `Load`, so `Procedure(name, definition)` runs it atomically with auditing. They enforce database-style
constraints: unique source keys, non-null core columns and referential integrity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.columns import ColumnOrName, all_not_null, select_and_cast
from starwright.functions.hashing import typed_hash_input
from starwright.functions.times import moment
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import (
    enforce_constraints,
    enforce_foreign_keys,
    repeated_keys,
)
from starwright.operators.dimension import with_defaults
from starwright.operators.lookup import VersionLookup, lookup_current
from starwright.operators.specs import (
    CURRENT,
    END,
    NK_HASH,
    START,
    UPDATE_HASH,
    UPDATED,
    CoreSpec,
    DimensionSpec,
    FactSpec,
)
from starwright.sources.table import Table
from starwright.storage.loading import load_dimension, load_fact, load_staging
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Snapshot, Transaction

Transformation = Callable[[Snapshot], DataFrame]

DUPLICATE_KEYS = "source keys that occur more than once"
MISSING_VALUES = "rows that lack a required value"


@dataclass(frozen=True)
class StagingLoad:
    """Upserts the source by primary key."""

    table: Table
    key: Sequence[str]
    source: Transformation

    def __call__(self, transaction: Transaction, at: datetime) -> ActionCounts:
        source_df = _validate_source(
            self.table.conform(self.source(transaction)), self.key, required=self.key
        )
        return load_staging(transaction, self.table, source_df, self.key)


@dataclass(frozen=True)
class DimensionLoad:
    """Loads a dimension. Null attributes default to the unknown member's values; a null key is an error."""

    spec: DimensionSpec
    source: Transformation

    @property
    def table(self) -> Table:
        """The target table."""
        return self.spec.table

    def __call__(self, transaction: Transaction, at: datetime) -> ActionCounts:
        spec = self.spec
        source_df = select_and_cast(self.source(transaction), spec.attributes)
        filled_df = with_defaults(source_df, replace(spec, natural_key={}))
        return load_dimension(
            transaction,
            spec,
            _hash_and_validate(filled_df, spec.attributes, spec, spec.natural_key),
            at,
        )


@dataclass(frozen=True)
class DimensionReference:
    """A fact table's foreign `key`, looked up by the source `columns` that hold the dimension's natural key.

    Resolves to the version valid at the timestamp in column `as_of`, or to the current version if `as_of` is unset.
    """

    dimension: DimensionSpec
    key: str
    columns: Sequence[str]
    as_of: str | None = None

    def members(self, snapshot: Snapshot) -> DataFrame:
        """Return the dimension's key and validity columns, with the keys renamed to match the fact table."""
        dimension_df = snapshot.read(self.dimension.table)
        keys_df = dimension_df.select(
            self.dimension.key, *self.dimension.natural_key, START, END, CURRENT
        )
        return keys_df.toDF(self.key, *self.columns, START, END, CURRENT)

    def look_up(self, snapshot: Snapshot, df: DataFrame, probe: DataFrame) -> DataFrame:
        """Add the foreign key to `df`, which must be derived from `probe`."""
        natural_key = dict(
            zip(self.columns, self.dimension.natural_key.values(), strict=True)
        )
        spec = replace(self.dimension, key=self.key, natural_key=natural_key)
        members_df = self.members(snapshot)
        if self.as_of:
            return (
                VersionLookup(members_df, spec)
                .as_of(df, self.as_of, probe)
                .drop("valid_versions")
            )
        return lookup_current(df, members_df, spec, probe).drop("matches")


@dataclass(frozen=True)
class FactLoad:
    """Loads a fact table. Derived columns are either foreign keys looked up via `references` or source columns."""

    spec: FactSpec
    source: Transformation
    references: Sequence[DimensionReference] = ()

    @property
    def table(self) -> Table:
        """The target table."""
        return self.spec.table

    def __call__(self, transaction: Transaction, at: datetime) -> ActionCounts:
        spec = self.spec
        foreign_keys = [reference.key for reference in self.references]
        source_columns = {
            name: dtype
            for name, dtype in {**spec.natural_key, **spec.values}.items()
            if name not in foreign_keys
        }
        required = [*spec.natural_key, *spec.hashed[UPDATE_HASH]]
        # Check uniqueness on the hash input: it has the same duplicates as the hash and is much smaller to shuffle.
        key_text = typed_hash_input(spec.natural_key, spec.escaped_hashes).alias(
            "key_text"
        )
        source_df = _validate_source(
            select_and_cast(self.source(transaction), source_columns),
            [key_text],
            required,
        )

        def with_foreign_keys(changes_df: DataFrame) -> DataFrame:
            for reference in self.references:
                changes_df = reference.look_up(transaction, changes_df, probe=source_df)
            return changes_df

        counts = load_fact(transaction, spec, source_df, at, with_foreign_keys)
        members_by_key = {
            reference.key: reference.members(transaction)
            for reference in self.references
        }
        enforce_foreign_keys(
            transaction.written(spec.table).filter(F.col(UPDATED) == moment(at)),
            members_by_key,
        )
        return counts


@dataclass(frozen=True)
class MartLoad:
    """Overwrites a serving table with the source."""

    table: Table
    source: Transformation

    def __call__(self, transaction: Transaction, at: datetime) -> ActionCounts:
        return ActionCounts(
            inserted=transaction.replace(self.table, self.source(transaction))
        )


def _hash_and_validate(
    source_df: DataFrame,
    columns: Mapping[str, str],
    spec: CoreSpec,
    required: Iterable[str],
) -> DataFrame:
    # The hash is the merge's join key, so it must be unique.
    return _validate_source(
        spec.with_hashes(select_and_cast(source_df, columns)), [NK_HASH], required
    )


def _validate_source(
    source_df: DataFrame, key: Iterable[ColumnOrName], required: Iterable[str]
) -> DataFrame:
    """Enforce unique and not-null constraints. The source is materialized so the validated rows are the ones loaded."""
    df = materialize(source_df)
    keys_df = df.select(*key)
    enforce_constraints(
        {
            DUPLICATE_KEYS: repeated_keys(keys_df, keys_df.columns),
            MISSING_VALUES: df.filter(~all_not_null(required)),
        }
    )
    return df
