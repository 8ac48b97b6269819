"""Constraints on the ledger star schema and the minimal repairs needed to satisfy them.

Prefer running `repairs` first: it fixes full version histories and resolves orphaned lines to their actual accounts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.control.audit import Procedure
from starwright.control.rules import ForeignKey, MaxLength, Unique, enable_rules
from starwright.functions.columns import or_default
from starwright.operators.actions import ActionCounts
from starwright.operators.constraints import find_orphans, repeated_keys
from starwright.operators.keys import UNKNOWN_KEY
from starwright.operators.skew import salted_join
from starwright.operators.specs import CURRENT, TYPE1_HASH
from starwright.plans.ledger import ACCOUNTS, DIM_ACCOUNT, ENTRIES, FACT_ENTRY
from starwright.plans.loads.accounts import ADD_UNKNOWN_ACCOUNT
from starwright.storage.loading import overwrite_rows
from starwright.storage.scratch import materialize
from starwright.storage.warehouse import Transaction

MAX_NAME_LENGTH = 255

LEDGER_RULES = {
    "current versions that share an account": Unique(
        DIM_ACCOUNT, ["gl_string"], among=CURRENT
    ),
    "lines whose account key is no member": ForeignKey(
        FACT_ENTRY, ACCOUNTS.key, DIM_ACCOUNT, ACCOUNTS.key
    ),
    "account names that are too long": MaxLength(
        DIM_ACCOUNT, "account_name", MAX_NAME_LENGTH
    ),
}


def truncate_account_name() -> Column:
    """Truncate the account name to the dimension's maximum length."""
    return F.substring("account_name", 1, MAX_NAME_LENGTH)


def _enable_rules(transaction: Transaction, at: datetime) -> ActionCounts:
    enable_rules(transaction, LEDGER_RULES)
    return ActionCounts()


def _repair_and_enable_rules(transaction: Transaction, at: datetime) -> ActionCounts:
    """Fix constraint violations, then enable the rules.

    If an account has several current versions, only the latest stays current. Long names are truncated, and
    orphaned lines are assigned to the unknown member.
    """
    unknown_counts = ADD_UNKNOWN_ACCOUNT.load(transaction, at)
    dimension_df = transaction.read(DIM_ACCOUNT)
    key = F.col(ACCOUNTS.key)
    surviving_key = F.max(F.struct(key == UNKNOWN_KEY, key))[ACCOUNTS.key]
    duplicates_df = materialize(
        repeated_keys(dimension_df.filter(CURRENT), ["gl_string"], winner=surviving_key)
    )
    is_superseded = F.col(CURRENT) & or_default(key != F.col("winner"), False)
    repaired_df = (
        salted_join(dimension_df, duplicates_df, ["gl_string"], "left")
        .filter(is_superseded | (F.length("account_name") > MAX_NAME_LENGTH))
        .withColumns(
            {
                CURRENT: F.col(CURRENT) & ~is_superseded,
                "account_name": truncate_account_name(),
            }
        )
        .withColumn(TYPE1_HASH, ACCOUNTS.hashes()[TYPE1_HASH])
    )
    orphans_df = find_orphans(
        transaction.read(FACT_ENTRY), dimension_df, [ACCOUNTS.key]
    )
    rekeyed_df = orphans_df.withColumn(ACCOUNTS.key, F.lit(UNKNOWN_KEY))
    repair_counts = overwrite_rows(
        transaction, DIM_ACCOUNT, ACCOUNTS.key, repaired_df, at
    )
    return (
        unknown_counts
        + repair_counts
        + overwrite_rows(transaction, FACT_ENTRY, ENTRIES.key, rekeyed_df, at)
        + _enable_rules(transaction, at)
    )


ENABLE_RULES = Procedure("admin.enable_ledger_rules", _enable_rules)
REPAIR_AND_ENABLE_RULES = Procedure(
    "admin.repair_and_enable_ledger_rules", _repair_and_enable_rules
)
