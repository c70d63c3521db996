"""DuckDB SQL reference implementations of the auction queries, used by the tests."""

from creasebook.operators.sql import (
    ALL_ROUNDERS,
    BATTING_STATS,
    BATTING_STYLES,
    BOWLING,
    BALLS_WITH_SEASON,
    BALLS_WITH_VENUE,
    batting_stats_sql,
    bowling_stats_sql,
)
from creasebook.players.sql import FIELDING_RECORDS_SQL, build_partnerships_sql


def _rankings_sql(dismissal_expr: str) -> str:
    """Build a subquery of each category's qualified players with stats, ``rank`` and ``metric_value``."""
    batters = batting_stats_sql(BALLS_WITH_SEASON, dismissal_expr)
    bowlers = bowling_stats_sql("deliveries", dismissal_expr)
    batters_with_venue = batting_stats_sql(BALLS_WITH_VENUE, dismissal_expr)

    def build_ranking(category: str, source: str, metric: str, sort_order: str) -> str:
        return f"""
        SELECT '{category}' AS category, *, ({metric})::DOUBLE AS metric_value,
            row_number() OVER (ORDER BY {metric} {sort_order}, player NULLS LAST)::INTEGER AS rank
        FROM {source}"""

    descending = "DESC NULLS FIRST"
    ascending = "ASC NULLS LAST"
    anchors = (
        f"{batters_with_venue} WHERE seasons >= 3 AND faced >= 500 AND pace >= 130"
    )
    all_rounders = (
        f"{batters} JOIN {bowlers} USING (player) WHERE faced >= 500 AND bowled >= 300"
    )
    ranking_queries = [
        build_ranking(
            "aggressive_batters", f"{batters} WHERE faced >= 500", "pace", descending
        ),
        build_ranking("anchor_batters", anchors, "per_out", descending),
        build_ranking(
            "hard_hitters",
            f"{batters} WHERE seasons >= 3",
            "in_fours + in_sixes",
            descending,
        ),
        build_ranking(
            "economical_bowlers",
            f"{bowlers} WHERE bowled >= 500",
            "per_over",
            ascending,
        ),
        build_ranking(
            "wicket_taking_bowlers",
            f"{bowlers} WHERE bowled >= 500",
            "per_wicket",
            ascending,
        ),
        build_ranking(
            "all_rounders",
            all_rounders,
            "pace",
            f"{descending}, per_wicket {ascending}",
        ),
    ]
    return f"({' UNION ALL BY NAME '.join(ranking_queries)})"


RANKINGS = _rankings_sql("dismissal_kind")


def _top_ten_sql(category: str, columns: str) -> str:
    return f"""
    SELECT {columns} FROM {RANKINGS} WHERE category = '{category}' AND rank <= 10 ORDER BY rank"""


AGGRESSIVE_BATTERS_SQL = _top_ten_sql(
    "aggressive_batters",
    "player AS batsman, runs AS total_runs, faced AS total_balls, pace AS strike_rate",
)

ANCHOR_BATTERS_SQL = _top_ten_sql(
    "anchor_batters",
    """player AS batsman, runs AS total_runs, faced AS total_balls, outs, pace AS strike_rate,
    per_out AS average""",
)

HARD_HITTERS_SQL = _top_ten_sql(
    "hard_hitters",
    """player AS batsman, in_fours AS runs_from_fours, in_sixes AS runs_from_sixes,
    in_fours + in_sixes AS total_boundary_runs""",
)

ECONOMICAL_BOWLERS_SQL = _top_ten_sql(
    "economical_bowlers",
    """player AS bowler, bowled AS total_balls, conceded AS total_runs_conceded,
    per_over AS economy_rate""",
)

WICKET_TAKING_BOWLERS_SQL = _top_ten_sql(
    "wicket_taking_bowlers",
    "player AS bowler, bowled AS total_balls, wickets AS total_wickets, per_wicket AS strike_rate",
)

ALL_ROUNDERS_SQL = _top_ten_sql(
    "all_rounders",
    """player, runs AS total_runs, faced AS total_balls_faced, pace AS batting_strike_rate,
    bowled AS total_balls_bowled, wickets AS total_wickets, per_wicket AS bowling_strike_rate""",
)

BOUNDARY_SHARE_HITTERS_SQL = f"""
    SELECT player AS batsman, runs AS total_runs, in_fours + in_sixes AS total_boundary_runs,
        total_boundary_runs / runs AS boundary_share
    FROM {BATTING_STATS} WHERE seasons >= 3 AND faced >= 500 AND runs <> 0
    ORDER BY boundary_share DESC, player NULLS LAST LIMIT 10"""

ALL_ROUNDERS_COMBINED_RANK_SQL = f"""
    SELECT player, rank() OVER (ORDER BY pace DESC NULLS LAST)::INTEGER AS batting_rank,
        rank() OVER (ORDER BY per_wicket NULLS LAST)::INTEGER AS bowling_rank,
        batting_rank + bowling_rank AS rank_sum
    FROM {ALL_ROUNDERS} ORDER BY rank_sum, player LIMIT 10"""

AUCTION_TARGETS_SQL = f"""
    SELECT category, rank, player, metric_value, rank <= 3 AS is_priority
    FROM {RANKINGS} WHERE rank <= 10"""

AVAILABLE_AUCTION_TARGETS_SQL = f"""
    SELECT category, place AS rank, player, metric_value, place <= 3 AS is_priority, auction_value
    FROM (
        SELECT *, row_number() OVER (PARTITION BY category ORDER BY rank)::INTEGER AS place
        FROM {RANKINGS} ANTI JOIN unavailable_players USING (player) WHERE player IS NOT NULL
    ) LEFT JOIN player_values USING (player)
    WHERE place <= 10"""

PLAYER_RANKINGS_SQL = f"""
    SELECT category, rank, player, metric_value, count(*) OVER (PARTITION BY category) AS qualifiers
    FROM {RANKINGS}"""

SHORTLISTS_WITHOUT_NA_SQL = f"""
    SELECT category, rank, player,
        if(category = 'anchor_batters', outs, wickets) AS dismissals,
        if(category = 'anchor_batters', per_out, per_wicket) AS per_dismissal
    FROM {_rankings_sql("nullif(dismissal_kind, 'NA')")}
    WHERE rank <= 10 AND category IN ('anchor_batters', 'wicket_taking_bowlers', 'all_rounders')"""

VALUE_PICKS_SQL = f"""
    WITH offers AS (
        SELECT * FROM (
            SELECT 'batting' AS discipline, player, coalesce(pace, 0) AS metric_value, 1 AS sign
            FROM {BATTING_STATS} WHERE faced >= 500
            UNION ALL
            SELECT 'bowling', player, coalesce(per_over, 0), -1 FROM {BOWLING} WHERE bowled >= 500
        ) JOIN player_values USING (player) ANTI JOIN unavailable_players USING (player)
        WHERE isfinite(auction_value) AND auction_value > 0)
    SELECT discipline, player, auction_value, metric_value FROM offers own
    WHERE NOT EXISTS (
        FROM offers rival
        WHERE rival.discipline = own.discipline AND rival.auction_value <= own.auction_value
            AND rival.sign * rival.metric_value >= own.sign * own.metric_value
            AND (rival.auction_value < own.auction_value OR rival.metric_value <> own.metric_value)
    )"""

_SQUARED_DISTANCE = " + ".join(
    f"""coalesce(pow((lost.{feature} - other.{feature})
        / (SELECT nullif(stddev_pop({feature}), 0) FROM styles), 2), 0)"""
    for feature in ("dot_share", "four_share", "six_share", "out_share")
)

REPLACEMENT_BATTERS_SQL = f"""
    WITH styles AS (
        SELECT *, EXISTS (FROM unavailable_players WHERE player = batsman) AS listed
        FROM {BATTING_STYLES})
    SELECT player, row_number() OVER (
            PARTITION BY player ORDER BY round(distance, 11), replacement)::INTEGER AS rank,
        replacement, distance
    FROM (
        SELECT lost.batsman AS player, other.batsman AS replacement,
            sqrt({_SQUARED_DISTANCE}) AS distance
        FROM styles lost JOIN styles other ON lost.listed AND NOT other.listed)
    QUALIFY rank <= 3"""

WICKETKEEPERS_SQL = f"""
    SELECT player, stumpings, catches, runs AS total_runs, pace AS batting_strike_rate
    FROM {BATTING_STATS} JOIN ({FIELDING_RECORDS_SQL}) ON player = fielder
    WHERE is_keeper AND faced >= 500 ORDER BY pace DESC NULLS FIRST, player LIMIT 10"""

_IS_BOWLERS_WICKET = """
    dismissal_kind IN ('caught', 'bowled', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')"""

PARTNERSHIP_BREAKERS_SQL = f"""
    SELECT player, bowled AS total_balls_bowled, count(*) AS stands_broken,
        bowled / count(*) AS balls_per_stand
    FROM {BOWLING} JOIN ({build_partnerships_sql(_IS_BOWLERS_WICKET)}) ON player = broken_by
    WHERE runs >= 50 AND bowled >= 500
    GROUP BY player, bowled ORDER BY balls_per_stand, player LIMIT 10"""

PRESSURE_BOWLERS_SQL = """
    SELECT bowler AS player, count(*) AS balls,
        count(DISTINCT (match_id, inning, "over")) FILTER (in_maiden) AS maidens,
        avg(dot) AS dot_share
    FROM (
        SELECT *, if(total_runs = 0, 1, 0) AS dot,
            min(dot) OVER spell = 1 AND count(DISTINCT ball) OVER spell >= 6 AS in_maiden
        FROM deliveries WHERE bowler IS NOT NULL AND list_count([match_id, inning, "over"]) = 3
        WINDOW spell AS (PARTITION BY bowler, match_id, inning, "over"))
    GROUP BY bowler HAVING balls >= 500 ORDER BY dot_share DESC, player LIMIT 10"""

CHASE_FINISHERS_SQL = """
    WITH judged AS (
        SELECT *, coalesce(batsman_runs, 0) AS hit, coalesce(total_runs, 0) AS scored,
            1 + sum(scored) FILTER (inning = 1) OVER (PARTITION BY match_id)
            - coalesce(sum(scored) OVER (PARTITION BY match_id, inning ORDER BY "over"
                RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0) AS needed
        FROM deliveries WHERE match_id IS NOT NULL AND "over" IS NOT NULL)
    SELECT batsman AS player, count(*) AS balls, sum(hit)::BIGINT AS runs,
        sum(if(hit IN (4, 6), hit, 0))::BIGINT AS boundary_runs, 100 * runs / balls AS strike_rate
    FROM judged
    WHERE inning = 2 AND batsman IS NOT NULL
        AND needed / (20 - least(greatest("over", 0), 19)) BETWEEN 9 AND 18
    GROUP BY batsman HAVING balls >= 100 ORDER BY strike_rate DESC, player LIMIT 10"""

_DISMISSAL_OR_NULL = "nullif(dismissal_kind, 'NA')"


def _balls_by_auction_sql(source: str, join_condition: str) -> str:
    """Build a subquery joining balls to ``auction`` years, with players keyed by (auction, name)."""
    return f"""(
    SELECT * REPLACE (
        {{'auction': auction, 'name': batsman}} AS batsman,
        {{'auction': auction, 'name': bowler}} AS bowler)
    FROM {source} JOIN (SELECT DISTINCT season AS auction FROM {BALLS_WITH_SEASON}) ON {join_condition})"""


_PRIOR_SEASON_BALLS = _balls_by_auction_sql(BALLS_WITH_SEASON, "season < auction")
_PRIOR_SEASON_LISTED_BALLS = _balls_by_auction_sql(BALLS_WITH_VENUE, "season < auction")
_SEASON_BALLS = _balls_by_auction_sql(BALLS_WITH_SEASON, "season = auction")

SHORTLIST_BACKTEST_SQL = f"""
    WITH batters AS (SELECT player.*, * FROM {batting_stats_sql(_PRIOR_SEASON_BALLS, _DISMISSAL_OR_NULL)}),
    listed AS (SELECT player.*, * FROM {batting_stats_sql(_PRIOR_SEASON_LISTED_BALLS, _DISMISSAL_OR_NULL)}),
    bowlers AS (SELECT player.*, * FROM {bowling_stats_sql(_PRIOR_SEASON_BALLS, _DISMISSAL_OR_NULL)}),
    field (category, auction, name, metric_value, most, least) AS (
        SELECT 'aggressive_batters', auction, name, pace, pace, 0.0 FROM batters WHERE faced >= 500
        UNION ALL SELECT 'anchor_batters', auction, name, per_out, per_out, 0
        FROM listed WHERE seasons >= 3 AND faced >= 500 AND pace >= 130
        UNION ALL SELECT 'hard_hitters', auction, name, in_fours + in_sixes, in_fours + in_sixes, 0
        FROM batters WHERE seasons >= 3
        UNION ALL SELECT 'economical_bowlers', auction, name, per_over, 0, per_over
        FROM bowlers WHERE bowled >= 500
        UNION ALL SELECT 'wicket_taking_bowlers', auction, name, per_wicket, 0, per_wicket
        FROM bowlers WHERE bowled >= 500
        UNION ALL SELECT 'all_rounders', auction, name, pace, pace, per_wicket
        FROM batters JOIN bowlers USING (auction, name) WHERE faced >= 500 AND bowled >= 300),
    actual (auction, name, balls, category, actual_value) AS (
        SELECT player.*, faced,
            unnest(['aggressive_batters', 'anchor_batters', 'hard_hitters', 'all_rounders']),
            unnest([pace, per_out, in_fours + in_sixes, pace])
        FROM {batting_stats_sql(_SEASON_BALLS, _DISMISSAL_OR_NULL)}
        UNION ALL SELECT player.*, bowled, unnest(['economical_bowlers', 'wicket_taking_bowlers']),
            unnest([per_over, per_wicket])
        FROM {bowling_stats_sql(_SEASON_BALLS, _DISMISSAL_OR_NULL)}),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY auction, category
            ORDER BY most DESC NULLS FIRST, least NULLS LAST, name NULLS LAST)::INTEGER AS rank
        FROM field LEFT JOIN actual USING (auction, name, category))
    SELECT auction AS season, category, rank, name AS player, metric_value,
        coalesce(balls, 0) AS balls, actual_value,
        median(actual_value) FILTER (rank > 10) OVER (PARTITION BY auction, category)
            AS others_median
    FROM ranked QUALIFY rank <= 10"""
