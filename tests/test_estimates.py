"""Sketch and bootstrap estimates stay within their stated error bounds."""

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from creasebook.models.intervals import estimate_strike_rate_intervals
from creasebook.operators.sql import BATTING_INNINGS, BALLS_WITH_VENUE
from creasebook.reports import queries
from creasebook.sources.league import LeagueReader
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_player_pool_is_close_to_exact_counts(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        f"""SELECT ['venue_year', 'venue', 'year', 'all'][grouping(match_venue, year) + 1],
            match_venue, year, count(DISTINCT player)
        FROM (
            SELECT match_venue, year(match_date) AS year, unnest([batsman, bowler]) AS player
            FROM {BALLS_WITH_VENUE})
        WHERE player IS NOT NULL AND match_venue IS NOT NULL AND year IS NOT NULL
        GROUP BY CUBE (match_venue, year)""",
    )
    rows = queries.approx_player_pool(spark, data_dir).collect()
    approx_counts = {row[:3]: row.players for row in rows}
    assert approx_counts == pytest.approx(
        {row[:3]: row[3] for row in exact_rows}, rel=0.05
    )


def test_approx_quantiles_are_close_to_exact_ranks(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        f"""SELECT year(day), list(100 * runs / balls) FROM {BATTING_INNINGS}
        JOIN (SELECT match_id, min(match_date) AS day FROM league_matches GROUP BY 1)
            USING (match_id)
        WHERE balls >= 10 AND day IS NOT NULL GROUP BY 1""",
    )
    rates_by_season = {season: np.array(values) for season, values in exact_rows}
    rows = queries.approx_strike_rate_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        product(rates_by_season, (10, 25, 50, 75, 90))
    )
    for season, percentile, innings_count, estimate in rows:
        assert innings_count == len(rates_by_season[season])
        assert 100 * np.mean(rates_by_season[season] < estimate) <= percentile + 1
        assert 100 * np.mean(rates_by_season[season] <= estimate) >= percentile - 1


def test_confidence_intervals_are_close_to_reference_bootstrap(spark, data_dir):
    innings_by_batsman = defaultdict(list)
    innings_sql = f"SELECT batsman, runs, balls FROM {BATTING_INNINGS} ORDER BY ALL"
    for batsman, *innings in fetch_sql_rows(data_dir, innings_sql):
        innings_by_batsman[batsman].append(innings)
    eligible_batsmen = {
        name
        for name, career in innings_by_batsman.items()
        if len(career) >= 10 and sum(b for _, b in career) >= 500
    }

    deliveries_df = LeagueReader(spark, data_dir).deliveries
    rows = sorted(estimate_strike_rate_intervals(deliveries_df).collect())
    assert [row.batsman for row in rows] == sorted(eligible_batsmen)
    assert rows == sorted(
        estimate_strike_rate_intervals(deliveries_df.repartition(5)).collect()
    )

    rng = np.random.default_rng(0)
    for row in rows:
        runs, balls = np.array(innings_by_batsman[row.batsman]).T
        sample_indices = rng.integers(len(runs), size=(5000, len(runs)))
        low, high = np.quantile(
            100 * runs[sample_indices].sum(1) / balls[sample_indices].sum(1),
            [0.05, 0.95],
        )
        assert (row.innings, row.strike_rate) == (
            len(runs),
            100 * runs.sum() / balls.sum(),
        )
        assert (row.low, row.high) == pytest.approx(
            (low, high), abs=0.15 * (high - low)
        )
