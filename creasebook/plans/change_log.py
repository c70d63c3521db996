"""Tracks the latest change per key, so late-arriving older changes never overwrite newer ones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.functions.scoring import all_not_null
from creasebook.sources.warehouse import (
    MATCH_PARTITIONING,
    StoredTable,
    WrittenPartitions,
)


@dataclass(frozen=True)
class ChangeLog:
    """Compacted log of full-row changes that keeps only the highest ``version`` per ``key``.

    The result depends only on the set of changes, not on their order, batching or duplicates.
    """

    table: StoredTable
    key: Sequence[str]
    version: Sequence[str]

    def identified(self, changes: DataFrame) -> DataFrame:
        """Return the changes whose key columns are all non-null."""
        return changes.filter(all_not_null(self.key))

    def unidentified(self, changes: DataFrame) -> DataFrame:
        """Return the deduplicated changes that have a null key column."""
        return changes.filter(~all_not_null(self.key)).distinct()

    def record(self, changes: DataFrame) -> WrittenPartitions:
        """Merge changes with non-null keys into the log, rewriting only the affected partitions."""
        valid_changes = self.identified(changes)
        payload = F.struct(*valid_changes.drop(*self.key).columns)
        latest_payload = F.max_by(payload, F.struct(*self.version)).alias("winner")

        def merge_latest(stored: DataFrame) -> DataFrame:
            combined = stored.unionByName(valid_changes)
            return (
                combined.groupBy(*self.key)
                .agg(latest_payload)
                .select(*self.key, "winner.*")
            )

        return self.table.rewrite(
            valid_changes, merge_latest, valid_changes.schema, MATCH_PARTITIONING
        )

    def current(self, keys: DataFrame) -> DataFrame:
        """Return the latest changes matching ``keys``, which holds the full key or a key prefix."""
        return self.table.rows_for(keys)
