"""Jobs that merge corrections into warehouse tables. Each job returns the updated table.

Changes are logged first and then applied in one step that rewrites only the affected partitions.
Merges are idempotent, and the result does not depend on the order or batching of changes.
"""

from pyspark.sql import DataFrame

from creasebook.operators.enrich import match_places, venue_deliveries
from creasebook.operators.joins import split_by_key_bitmap
from creasebook.plans.change_log import ChangeLog
from creasebook.plans.derived_tables import align_to_stored_schema
from creasebook.schemas import BALL_KEY, DELIVERIES_SCHEMA, MATCHES_SCHEMA
from creasebook.sources.scratch import materialize
from creasebook.sources.warehouse import (
    MATCH_PARTITIONING,
    StoredTable,
    Warehouse,
    WrittenPartitions,
)
from creasebook.table_names import DELIVERIES, MATCHES, VENUE_DELIVERIES

UNIDENTIFIED_REVISIONS = "unidentified_revisions"
UNIDENTIFIED_MESSAGES = "unidentified_messages"


def merge_match_revisions(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revision of each revised match, replacing all of its existing rows."""
    latest_revisions, partitions = _resolve_latest_revisions(warehouse, revisions)
    warehouse[MATCHES].replace_keys(
        latest_revisions.select("match_id"),
        latest_revisions,
        MATCH_PARTITIONING,
        within=partitions,
    )
    return warehouse[MATCHES].read()


def refresh_venue_table(
    warehouse: Warehouse, deliveries: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Refresh revised matches in ``deliveries_v03``, with the same result as a full rebuild.

    Rows are rebuilt from ``deliveries`` because a late-arriving match has none in the table yet.
    """
    latest_revisions, partitions = _resolve_latest_revisions(warehouse, revisions)
    table = warehouse[VENUE_DELIVERIES]
    match_ids = latest_revisions.select("match_id")
    affected_deliveries, _ = split_by_key_bitmap(deliveries, match_ids, ["match_id"])
    rebuilt = venue_deliveries(affected_deliveries, match_places(latest_revisions))
    table.replace_keys(match_ids, rebuilt, MATCH_PARTITIONING, within=partitions)
    return table.read()


def merge_ball_feed(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Insert, update or delete each delivery according to its latest feed message."""
    change_log = ChangeLog(warehouse["ball_messages"], BALL_KEY, ["message_id"])
    latest_messages, partitions = _log_and_resolve_changes(
        change_log, messages, warehouse[UNIDENTIFIED_MESSAGES], "message_id"
    )
    table = warehouse[DELIVERIES]
    upserts = latest_messages.filter(~latest_messages.is_void).select(
        *DELIVERIES_SCHEMA.names
    )
    aligned_upserts = align_to_stored_schema(warehouse, upserts)
    table.replace_keys(
        latest_messages.select(*BALL_KEY),
        aligned_upserts,
        MATCH_PARTITIONING,
        within=partitions,
    )
    return table.read()


def _resolve_latest_revisions(
    warehouse: Warehouse, revisions: DataFrame
) -> tuple[DataFrame, WrittenPartitions]:
    change_log = ChangeLog(
        warehouse["match_revisions"], ["match_id"], ["revised_at", "revision_id"]
    )
    latest_revisions, partitions = _log_and_resolve_changes(
        change_log, revisions, warehouse[UNIDENTIFIED_REVISIONS], "revision_id"
    )
    return latest_revisions.select(*MATCHES_SCHEMA.names), partitions


def _log_and_resolve_changes(
    change_log: ChangeLog,
    changes: DataFrame,
    quarantine_table: StoredTable,
    id_col: str,
) -> tuple[DataFrame, WrittenPartitions]:
    """Log ``changes`` and return the latest change per affected key and the partitions written."""
    quarantine_table.upsert(change_log.unidentified(changes), [id_col])
    is_first_batch = not change_log.table.exists()
    partitions = change_log.record(changes)
    if is_first_batch:
        # The log holds only this batch's latest changes, so skip the lookup and materialization.
        return change_log.table.read(), partitions
    affected_keys = change_log.identified(changes).select(*change_log.key).distinct()
    return materialize(change_log.current(affected_keys), "winning-changes"), partitions
