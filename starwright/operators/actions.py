"""Row-level load actions and their counts for the audit log."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

ACTION_COLUMN = "action_type"
INSERT = "INSERT"
UPDATE = "UPDATE"


@dataclass(frozen=True)
class ActionCounts:
    """Counts of the rows a job inserted, updated and deleted. Only repair and cleanup jobs delete rows."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    def __add__(self, other: ActionCounts) -> ActionCounts:
        return ActionCounts(
            self.inserted + other.inserted,
            self.updated + other.updated,
            self.deleted + other.deleted,
        )


def count_actions(df: DataFrame, write: Callable[[DataFrame], object]) -> ActionCounts:
    """Call `write` on `df` and count inserts and updates by `action_type` in the same pass."""
    observation = Observation()
    action = F.col(ACTION_COLUMN)
    write(
        df.observe(
            observation,
            F.count_if(action == INSERT).alias(INSERT),
            F.count_if(action == UPDATE).alias(UPDATE),
        )
    )
    return ActionCounts(observation.get[INSERT], observation.get[UPDATE])
