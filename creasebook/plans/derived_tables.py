"""Jobs that backfill the season column and build the two tables derived from the deliveries."""

from pyspark.sql import DataFrame

from creasebook.operators.enrich import with_ball_result, with_season, with_venue
from creasebook.sources.warehouse import SaveMode, Warehouse
from creasebook.table_names import (
    DELIVERIES,
    LABELLED_DELIVERIES,
    MATCHES,
    VENUE_DELIVERIES,
)


def backfill_season(warehouse: Warehouse, matches: DataFrame) -> DataFrame:
    """Add or recompute ``season`` in the deliveries table without adding or dropping rows."""
    table = warehouse[DELIVERIES]
    table.write(with_season(table.read(), matches), "overwrite")
    return table.read()


def align_to_stored_schema(
    warehouse: Warehouse, new_deliveries: DataFrame
) -> DataFrame:
    """Add ``season`` to ``new_deliveries`` if the stored deliveries already have that column."""
    table = warehouse[DELIVERIES]
    has_season = table.exists() and "season" in table.read().columns
    return (
        with_season(new_deliveries, warehouse[MATCHES].read())
        if has_season
        else new_deliveries
    )


def create_labelled_table(
    warehouse: Warehouse, deliveries: DataFrame, mode: SaveMode = "error"
) -> DataFrame:
    """Add ``ball_result`` to ``deliveries``, which have ``season``, and write ``deliveries_v02``."""
    table = warehouse[LABELLED_DELIVERIES]
    table.write(with_ball_result(deliveries), mode)
    return table.read()


def create_venue_table(
    warehouse: Warehouse,
    matches: DataFrame,
    mode: SaveMode = "error",
    by_season: bool = False,
) -> DataFrame:
    """Enrich ``deliveries_v02`` with venue and date, and write it as ``deliveries_v03``.

    With ``by_season`` the table is partitioned by season, which enables partition pruning.
    """
    table = warehouse[VENUE_DELIVERIES]
    enriched = with_venue(warehouse[LABELLED_DELIVERIES].read(), matches)
    table.write(enriched, mode, ["season"] if by_season else [])
    return table.read()


def rebuild_derived_tables(warehouse: Warehouse, by_season: bool = False) -> None:
    """Recompute ``season`` and both derived tables after the matches or deliveries change."""
    matches = warehouse[MATCHES].read()
    create_labelled_table(warehouse, backfill_season(warehouse, matches), "overwrite")
    create_venue_table(warehouse, matches, "overwrite", by_season)
