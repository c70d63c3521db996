"""DuckDB SQL equivalents of the batch jobs, used by the tests as reference results."""

from creasebook.auction.sql import AUCTION_TARGETS_SQL, RANKINGS
from creasebook.charts import sql as charts
from creasebook.operators.sql import LABELLED_BALLS, BALLS_WITH_SEASON, BALLS_WITH_VENUE
from creasebook.players.sql import PLAYER_PROFILES_SQL
from creasebook.reports import sql as reports
from creasebook.schemas import DELIVERIES_SCHEMA, MATCHES_SCHEMA
from creasebook.sources.sql import (
    PARSED_DELIVERIES,
    PARSED_MATCHES,
    format_column_list,
    build_parse_sql,
)

_MATCH_COLUMNS = format_column_list(MATCHES_SCHEMA)
_BALL_COLUMNS = format_column_list(DELIVERIES_SCHEMA)
_IN_GOOD_FILE = "QUALIFY count(reason) OVER (PARTITION BY file_name) = 0"

LOAD_MATCHES_CSV_SQL = f"SELECT {_MATCH_COLUMNS} FROM {PARSED_MATCHES} {_IN_GOOD_FILE}"

LOAD_DELIVERIES_CSV_SQL = (
    f"SELECT {_BALL_COLUMNS} FROM {PARSED_DELIVERIES} {_IN_GOOD_FILE}"
)

LOAD_DELIVERIES_NA_AS_NULL_SQL = f"""
    SELECT {_BALL_COLUMNS} FROM {build_parse_sql("delivery_csv", DELIVERIES_SCHEMA, "NA")}
    WHERE reason IS NULL"""

SEASON_BACKFILL_SQL = f"FROM {BALLS_WITH_SEASON}"

BALL_RESULT_TABLE_SQL = f"FROM {LABELLED_BALLS}"

VENUE_DELIVERY_TABLE_SQL = f"FROM {BALLS_WITH_VENUE}"

MERGE_MATCH_REVISIONS_SQL = f"""
    SELECT * FROM league_matches ANTI JOIN match_revisions USING (match_id)
    UNION ALL
    SELECT {_MATCH_COLUMNS} FROM match_revisions WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY match_id ORDER BY revised_at DESC, revision_id DESC) = 1"""


def build_current_balls_sql(condition: str = "true") -> str:
    """Build SQL for each ball's latest message matching ``condition``, omitted if it is void."""
    return f"""(
    FROM ball_feed WHERE list_count([match_id, inning, "over", ball]) = 4 AND {condition}
    QUALIFY NOT is_void AND row_number() OVER (
        PARTITION BY match_id, inning, "over", ball ORDER BY message_id DESC) = 1)"""


MERGE_BALL_FEED_SQL = f"""
    SELECT * FROM deliveries ANTI JOIN ball_feed USING (match_id, inning, "over", ball)
    UNION ALL
    SELECT {_BALL_COLUMNS} FROM {build_current_balls_sql()}"""

REFRESH_VENUE_TABLE_SQL = f"""
    WITH revised AS ({MERGE_MATCH_REVISIONS_SQL})
    FROM (
        WITH league_matches AS (FROM revised)
        SELECT season, match_venue, count(DISTINCT match_id) AS match_count, count(*) AS balls,
            sum(total_runs)::BIGINT AS total_runs_scored
        FROM {BALLS_WITH_VENUE} GROUP BY ALL)"""

INCREMENTAL_CAREER_TOTALS_SQL = f"""
    WITH roles AS (
        SELECT unnest([batsman, bowler]) AS player, unnest([1, 0]) AS bats, unnest([0, 1]) AS bowls,
            season, coalesce(batsman_runs, 0) AS hit, coalesce(total_runs, 0) AS cost,
            (dismissal_kind IS NOT NULL)::INTEGER AS fell
        FROM {BALLS_WITH_SEASON} WHERE season IS NOT NULL)
    SELECT player, season, (sum(sum(bats)) OVER career)::BIGINT AS total_balls_faced,
        (sum(sum(bats * hit)) OVER career)::BIGINT AS total_runs,
        (sum(sum(bats * fell)) OVER career)::BIGINT AS outs,
        (sum(sum(bowls)) OVER career)::BIGINT AS total_balls_bowled,
        (sum(sum(bowls * cost)) OVER career)::BIGINT AS total_runs_conceded,
        (sum(sum(bowls * fell)) OVER career)::BIGINT AS total_wickets
    FROM roles WHERE player IS NOT NULL GROUP BY player, season
    WINDOW career AS (PARTITION BY player ORDER BY season)"""


def _build_summary_sql(
    name: str, report: str, order: str = "value DESC NULLS FIRST, key NULLS LAST"
) -> str:
    return f"""
    SELECT '{name}', row_number() OVER (ORDER BY {order})::INTEGER, key::VARCHAR, value::DOUBLE
    FROM ({report}) AS lines (key, value)"""


def _build_metrics_summary_sql(name: str, report: str) -> str:
    return _build_summary_sql(name, f"UNPIVOT ({report}) ON COLUMNS(*)", "key")


_REPORT_SUMMARIES = [
    _build_metrics_summary_sql("host_city_count", reports.HOST_CITY_COUNT_SQL),
    _build_metrics_summary_sql("boundary_dot_totals", reports.BOUNDARY_DOT_TOTALS_SQL),
    _build_summary_sql("boundaries_by_team", reports.BOUNDARIES_BY_TEAM_SQL),
    _build_summary_sql("dot_balls_by_team", reports.DOT_BALLS_BY_TEAM_SQL),
    _build_summary_sql("dismissals_by_kind", reports.DISMISSALS_BY_KIND_SQL, "key"),
    _build_summary_sql("top_extras_bowlers", reports.TOP_EXTRAS_BOWLERS_SQL),
    _build_summary_sql("runs_by_venue", reports.RUNS_BY_VENUE_SQL),
    _build_summary_sql("venue_runs_by_year", reports.VENUE_RUNS_BY_YEAR_SQL),
]

AUCTION_ANALYSIS_RUN_SQL = f"""
    WITH league_matches AS MATERIALIZED ({LOAD_MATCHES_CSV_SQL}),
        deliveries AS MATERIALIZED ({LOAD_DELIVERIES_CSV_SQL})
    SELECT category AS report, rank AS position, player AS label,
        if(category = 'all_rounders', per_wicket, metric_value) AS value
    FROM {RANKINGS} WHERE rank <= 10
    UNION ALL {" UNION ALL ".join(_REPORT_SUMMARIES)}"""


def _build_numeric_cells_sql(name: str, report: str, *key: str) -> str:
    first_key, second_key = (*key, "''")[:2]
    return f"""
    SELECT '{name}', key1, key2, field, number_value, NULL
    FROM (
        SELECT {first_key}::VARCHAR AS key1, {second_key}::VARCHAR AS key2,
            COLUMNS(* EXCLUDE ({", ".join(key)}))::DOUBLE
        FROM ({report}))
    UNPIVOT INCLUDE NULLS (number_value FOR field IN (COLUMNS(* EXCLUDE (key1, key2))))"""


_PRESENTED_NUMBERS = [
    _build_numeric_cells_sql(
        "auction_targets", "SELECT * EXCLUDE (player) FROM targets", "category", "rank"
    ),
    _build_numeric_cells_sql(
        "strike_rate_comparison", charts.STRIKE_RATE_COMPARISON_SQL, "player"
    ),
    _build_numeric_cells_sql(
        "average_vs_economy", charts.AVERAGE_VS_ECONOMY_SQL, "player"
    ),
    _build_numeric_cells_sql("player_profiles", PLAYER_PROFILES_SQL, "player"),
    _build_numeric_cells_sql("role_distribution", charts.ROLE_DISTRIBUTION_SQL, "role"),
    _build_numeric_cells_sql(
        "season_trend", charts.SEASON_TREND_SQL, "player", "season"
    ),
    _build_numeric_cells_sql(
        "value_vs_performance", charts.VALUE_VS_PERFORMANCE_SQL, "player"
    ),
    _build_numeric_cells_sql(
        "strike_rate_heatmap", charts.STRIKE_RATE_HEATMAP_SQL, "player", "metric"
    ),
    _build_numeric_cells_sql(
        "radar_scores", charts.RADAR_SCORES_SQL, "player", "metric"
    ),
    _build_numeric_cells_sql(
        "boundary_runs_vs_wickets", charts.BOUNDARY_RUNS_VS_WICKETS_SQL, "player"
    ),
    _build_numeric_cells_sql(
        "strike_rate_histogram", charts.STRIKE_RATE_HISTOGRAM_SQL, "metric", "bin_start"
    ),
]

AUCTION_PRESENTATION_RUN_SQL = f"""
    WITH league_matches AS MATERIALIZED ({LOAD_MATCHES_CSV_SQL}),
        deliveries AS MATERIALIZED ({LOAD_DELIVERIES_CSV_SQL}),
        targets AS MATERIALIZED ({AUCTION_TARGETS_SQL})
    SELECT 'auction_targets' AS report, category AS key1, rank::VARCHAR AS key2, 'player' AS field,
        NULL::DOUBLE AS number_value, player AS text_value
    FROM targets
    UNION ALL {" UNION ALL ".join(_PRESENTED_NUMBERS)}"""
