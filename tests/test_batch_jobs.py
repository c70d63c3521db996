"""The batch jobs produce the same tables regardless of input batching, replays or interruptions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from creasebook.auction.sql import AGGRESSIVE_BATTERS_SQL
from creasebook.operators.enrich import with_season
from creasebook.plans import (
    career_totals,
    derived_tables,
    loading,
    merges,
    queries,
    sql,
)
from creasebook.plans.analysis_run import run_analysis
from creasebook.schemas import DELIVERIES_SCHEMA
from creasebook.sources.csv_export import read_export
from creasebook.sources.league import LeagueReader
from creasebook.table_names import DELIVERIES, MATCHES, VENUE_DELIVERIES
from tests.builders import write_csv_files, write_league
from tests.comparison import assert_matches_sql
from tests.odd_league import odd_tables


@pytest.fixture
def data(spark, odd_dir):
    return LeagueReader(spark, odd_dir)


def split_out_of_order_with_replay(changes_df, id_column, split_id):
    is_new = F.col(id_column) >= split_id
    return (
        changes_df.filter(is_new),
        changes_df.filter(~is_new),
        changes_df.filter(~is_new),
    )


def override_input_tables(query, **overrides):
    """Return ``query`` with the given input tables replaced by the results of other queries."""
    staging_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED ({subquery})"
        for name, subquery in overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in overrides)
    return f"WITH {staging_ctes} FROM (WITH {alias_ctes} {query})"


@pytest.mark.parametrize(
    ("name", "last_step"),
    [
        ("load_matches_csv", f"/{MATCHES}/"),
        ("venue_delivery_table", VENUE_DELIVERIES),
        ("incremental_career_totals", "0000000002.json"),
        ("auction_presentation_run", "presentation/radar_scores"),
    ],
)
def test_interrupted_job_completes_on_rerun(
    data, warehouse, stopped_before, name, last_step
):
    job = getattr(queries, name)
    with stopped_before(last_step):
        job(data.spark, data.folder, warehouse.folder)
    result_df = job(data.spark, data.folder, warehouse.folder)
    assert_matches_sql(result_df, data.folder, getattr(sql, f"{name.upper()}_SQL"))


def test_every_record_is_loaded_or_quarantined(data, warehouse):
    records_df = data.table("delivery_csv")
    loaded_df = loading.load_valid_records(
        warehouse, DELIVERIES, records_df, DELIVERIES_SCHEMA, "NA"
    )
    quarantined_df = (
        loading.get_bad_records_table(warehouse, DELIVERIES)
        .read()
        .select(*records_df.columns)
    )
    assert quarantined_df.intersect(records_df).count() == quarantined_df.count() == 5
    assert loaded_df.count() + 5 == records_df.filter("record_no > 1").count()


def test_season_backfill_is_atomic_and_idempotent(data, warehouse, stopped_before):
    warehouse[DELIVERIES].write(data.deliveries)
    with stopped_before(DELIVERIES):
        derived_tables.backfill_season(warehouse, data.matches)
    assert_matches_sql(warehouse[DELIVERIES].read(), data.folder, "FROM deliveries")
    for _ in range(2):
        backfilled_df = derived_tables.backfill_season(warehouse, data.matches)
        assert_matches_sql(backfilled_df, data.folder, sql.SEASON_BACKFILL_SQL)


def test_derived_tables_are_not_overwritten_by_default(data, warehouse):
    for create_table, source_df in (
        (
            derived_tables.create_labelled_table,
            with_season(data.deliveries, data.matches),
        ),
        (derived_tables.create_venue_table, data.matches),
    ):
        create_table(warehouse, source_df)
        with pytest.raises(FileExistsError):
            create_table(warehouse, source_df)


def test_revisions_merge_in_any_order(data, warehouse):
    warehouse[MATCHES].write(data.matches)
    for batch_df in split_out_of_order_with_replay(
        data.table("match_revisions"), "revision_id", 50
    ):
        merged_df = merges.merge_match_revisions(warehouse, batch_df)
    assert_matches_sql(merged_df, data.folder, sql.MERGE_MATCH_REVISIONS_SQL)
    quarantined_sql = "SELECT DISTINCT * FROM match_revisions WHERE match_id IS NULL"
    assert_matches_sql(
        warehouse[merges.UNIDENTIFIED_REVISIONS].read(), data.folder, quarantined_sql
    )


def test_stale_message_does_not_restore_deleted_delivery(
    data, warehouse, stopped_before
):
    warehouse[DELIVERIES].write(data.deliveries)
    batches = split_out_of_order_with_replay(
        data.table("ball_feed"), "message_id", 1200
    )
    with stopped_before(f"/{DELIVERIES}/"):
        merges.merge_ball_feed(warehouse, batches[0])
    assert_matches_sql(warehouse[DELIVERIES].read(), data.folder, "FROM deliveries")
    for batch_df in batches:
        merged_df = merges.merge_ball_feed(warehouse, batch_df)
    assert_matches_sql(merged_df, data.folder, sql.MERGE_BALL_FEED_SQL)


def test_merge_populates_season_when_target_has_season_column(data, warehouse):
    warehouse[MATCHES].write(data.matches)
    warehouse[DELIVERIES].write(with_season(data.deliveries, data.matches))
    merged_df = merges.merge_ball_feed(warehouse, data.table("ball_feed"))
    expected_sql = override_input_tables(
        sql.SEASON_BACKFILL_SQL, deliveries=sql.MERGE_BALL_FEED_SQL
    )
    assert_matches_sql(merged_df, data.folder, expected_sql)


def test_incremental_refresh_matches_full_rebuild_across_seasons(
    data, warehouse, stopped_before
):
    derived_tables.create_labelled_table(
        warehouse, with_season(data.deliveries, data.matches)
    )
    derived_tables.create_venue_table(warehouse, data.matches, by_season=True)
    batches = split_out_of_order_with_replay(
        data.table("match_revisions"), "revision_id", 50
    )
    with stopped_before(VENUE_DELIVERIES):
        merges.refresh_venue_table(warehouse, data.deliveries, batches[0])
    for batch_df in batches:
        refreshed_df = merges.refresh_venue_table(warehouse, data.deliveries, batch_df)
    revised_matches_sql = sql.MERGE_MATCH_REVISIONS_SQL
    rebuild_sql = override_input_tables(
        sql.VENUE_DELIVERY_TABLE_SQL, league_matches=revised_matches_sql
    )
    assert_matches_sql(refreshed_df, data.folder, rebuild_sql)


def test_career_totals_handle_out_of_order_replayed_and_corrected_seasons(
    data, warehouse
):
    table = warehouse["careers"]
    stats_df = career_totals.season_figures(
        data.deliveries, data.matches, range(2008, 2021)
    )
    incorrect_df = stats_df.filter("season = 2009").withColumn(
        "player", F.concat("player", F.lit("?"))
    )
    career_totals.update_career_totals(table, incorrect_df)
    for seasons in [2012, 2020], [2008, 2013], [2009], [2020]:
        career_totals.update_career_totals(
            table, stats_df.filter(F.col("season").isin(seasons))
        )
    assert_matches_sql(table.read(), data.folder, sql.INCREMENTAL_CAREER_TOTALS_SQL)


def test_stored_seasons_are_not_recomputed(spark, data, tmp_path, warehouse):
    queries.incremental_career_totals(spark, data.folder, warehouse.folder)
    old_match_ids = {
        row.match_id for row in data.matches.filter("year(match_date) < 2020").collect()
    }
    tables = odd_tables()
    balls = [
        b | {"batsman_runs": 99} if b["match_id"] in old_match_ids else b
        for b in tables["deliveries"]
    ]
    modified_dir = write_league(tmp_path / "changed", **tables | {"deliveries": balls})
    totals_df = queries.incremental_career_totals(spark, modified_dir, warehouse.folder)
    assert_matches_sql(totals_df, data.folder, sql.INCREMENTAL_CAREER_TOTALS_SQL)


def test_analysis_of_csv_files_resumes_after_interruptions(
    spark, data, tmp_path, warehouse, stopped_before
):
    input_dirs = [
        write_csv_files(tmp_path / t, odd_tables()[t])
        for t in ("match_csv", "delivery_csv")
    ]
    failure_points = (
        "/deliveries/_versions/0000000001",
        "/deliveries/_versions/0000000002",
        VENUE_DELIVERIES,
        "exports/aggressive_batters",
    )
    for step in failure_points:
        with stopped_before(step):
            run_analysis(spark, loading.CsvInput(*input_dirs), warehouse.folder)
    export_path = Path(warehouse.folder, failure_points[-1])
    assert not export_path.exists()

    summary_df = run_analysis(spark, loading.CsvInput(*input_dirs), warehouse.folder)
    assert_matches_sql(summary_df, data.folder, sql.AUCTION_ANALYSIS_RUN_SQL)

    overrides = {
        "deliveries": sql.LOAD_DELIVERIES_CSV_SQL,
        "league_matches": sql.LOAD_MATCHES_CSV_SQL,
    }
    venue_table_sql = override_input_tables(sql.VENUE_DELIVERY_TABLE_SQL, **overrides)
    assert_matches_sql(warehouse[VENUE_DELIVERIES].read(), data.folder, venue_table_sql)
    schema = warehouse["results/aggressive_batters"].read().drop("position").schema
    shortlist_sql = override_input_tables(AGGRESSIVE_BATTERS_SQL, **overrides)
    exported_df = read_export(spark, str(export_path), schema)
    assert_matches_sql(exported_df, data.folder, shortlist_sql, ordered=True)

    with pytest.raises(FileExistsError, match="arguments"):
        run_analysis(
            spark, loading.CsvInput(*input_dirs, null_value="NA"), warehouse.folder
        )
