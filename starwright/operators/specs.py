"""Dimension and fact table specs: key columns and how changes to each column are handled."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.hashing import typed_hash
from starwright.operators.keys import UNKNOWN_KEY
from starwright.sources.table import Table

NK_HASH = "nk_hash"
TYPE1_HASH = "type1_hash"
TYPE2_HASH = "type2_hash"
UPDATE_HASH = "update_hash"
START = "effective_start_datetime"
END = "effective_end_datetime"
CURRENT = "is_current"
UPDATED = "last_updated_datetime"
LOADED = "load_datetime"

KEYS_PER_PARTITION = 2**28

LINEAGE_COLUMNS = {NK_HASH: "string", UPDATED: "timestamp_ntz", LOADED: "timestamp_ntz"}
VERSION_COLUMNS = {
    TYPE1_HASH: "string",
    TYPE2_HASH: "string",
    START: "timestamp_ntz",
    END: "timestamp_ntz",
    CURRENT: "boolean",
}


@dataclass(frozen=True, kw_only=True)
class CoreSpec:
    """Base spec for dimensions and facts. Column groups map names to Spark types, in hashing order."""

    name: str
    key: str
    natural_key: Mapping[str, str]
    escaped_hashes: bool = False
    hashes_whole_seconds: bool = False
    """Whether change detection ignores fractional seconds. Natural keys are always hashed at full precision."""

    @property
    def hashed(self) -> dict[str, Mapping[str, str]]:
        """Mapping of each hash column to its input columns."""
        return {NK_HASH: self.natural_key}

    def hashes(self, prefix: str = "") -> dict[str, Column]:
        """Build the expression for each hash column, prepending `prefix` to the input column names."""
        return {
            name: typed_hash(
                {prefix + column: dtype for column, dtype in columns.items()},
                self.escaped_hashes,
                self.hashes_whole_seconds and name != NK_HASH,
            )
            for name, columns in self.hashed.items()
        }

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast the hash input columns to their declared types."""
        dtypes = {
            name: dtype
            for columns in self.hashed.values()
            for name, dtype in columns.items()
        }
        return df.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
        )

    def with_hashes(self, df: DataFrame) -> DataFrame:
        """Add the hash columns to conformed source rows."""
        return df.withColumns(self.hashes())


@dataclass(frozen=True, kw_only=True)
class DimensionSpec(CoreSpec):
    """A slowly changing dimension whose `type1` columns are overwritten and whose `type2` columns are versioned."""

    type1: Mapping[str, str] = field(default_factory=dict)
    type2: Mapping[str, str] = field(default_factory=dict)
    reserves_unknown_key: bool = False
    """Whether the unknown member's natural key also means "unknown" in the source, rather than a real member."""

    def members(self, versions: DataFrame) -> DataFrame:
        """Return the versions that are eligible for natural key matching."""
        return (
            versions
            if self.reserves_unknown_key
            else versions.filter(F.col(self.key) != UNKNOWN_KEY)
        )

    @property
    def attributes(self) -> dict[str, str]:
        """The columns supplied by the source."""
        return {**self.natural_key, **self.type1, **self.type2}

    @property
    def hashed(self) -> dict[str, Mapping[str, str]]:
        """Mapping of each hash column to its input columns."""
        return {
            NK_HASH: self.natural_key,
            TYPE1_HASH: self.type1,
            TYPE2_HASH: self.type2,
        }

    @property
    def table(self) -> Table:
        """The table definition, with one row per version."""
        columns = {
            self.key: "bigint",
            **self.attributes,
            **VERSION_COLUMNS,
            **LINEAGE_COLUMNS,
        }
        return Table(f"core/{self.name}", **columns)


@dataclass(frozen=True, kw_only=True)
class FactSpec(CoreSpec):
    """A fact table whose `values` are overwritten when they change.

    Columns in `derived`, such as looked-up dimension keys, are written but excluded from change detection.
    The table is partitioned by month of the `months_of` column if set, otherwise by surrogate key range (load order).
    """

    values: Mapping[str, str]
    derived: tuple[str, ...] = ()
    months_of: str | None = None

    @property
    def hashed(self) -> dict[str, Mapping[str, str]]:
        """Mapping of each hash column to its input columns."""
        source_columns = {
            name: dtype
            for name, dtype in self.values.items()
            if name not in self.derived
        }
        return {NK_HASH: self.natural_key, UPDATE_HASH: source_columns}

    @property
    def table(self) -> Table:
        """The table definition, with one row per natural key."""
        columns = {
            self.key: "bigint",
            **self.natural_key,
            **self.values,
            UPDATE_HASH: "string",
            **LINEAGE_COLUMNS,
        }
        month = f"trunc(date(`{self.months_of}`), 'month')"
        key_range = f"`{self.key}` div {KEYS_PER_PARTITION}"
        table = Table(f"core/{self.name}", **columns).hashed_by(self.hashes)
        return table.partitioned(month if self.months_of else key_range)
