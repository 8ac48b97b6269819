"""Fault injection helpers for warehouse tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from starwright.sources.table import Table
from starwright.storage.warehouse import Transaction, Warehouse


@contextmanager
def outage_when_publishing(
    warehouse: Warehouse, table: Table, after: int = 0
) -> Iterator[None]:
    """Allow `after` commits to `table`, fail the next with a storage error, and expect the block to raise it."""
    original_publish, commits = warehouse.publish, []

    def publish_or_fail(transaction: Transaction) -> None:
        if transaction.folders(table) != warehouse.snapshot().folders(table):
            if len(commits) == after:
                raise OSError("storage is down")
            commits.append(transaction)
        original_publish(transaction)

    with patch.object(warehouse, "publish", publish_or_fail), pytest.raises(
        OSError, match="storage is down"
    ):
        yield
