"""Compare the distributed operators with brute-force results, using groups that span partitions."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from creasebook.operators import fixed_point, ranking
from creasebook.operators.components import with_connected_component
from creasebook.operators.neighbours import find_nearest_neighbours
from creasebook.operators.wickets import with_wickets_down
from creasebook.schemas import BALL_KEY
from creasebook.sources.league import LeagueReader
from tests.brute_force import components
from tests.builders import make_df
from tests.comparison import assert_rows_equal

GROUPS = ("hot", "cold", "", None)


@pytest.fixture(scope="module")
def scores():
    rng = random.Random(1)
    names = rng.choices(GROUPS, [6, 1, 1, 3], k=600)
    return [(name, step, rng.randrange(-3, 9)) for step, name in enumerate(names)]


@pytest.fixture
def score_table(spark, scores, many_tasks):
    shuffled_rows = random.Random(2).sample(scores, len(scores))
    return make_df(spark, shuffled_rows, "name string, step int, runs int")


def split_by_group(scores):
    return [[row for row in scores if row[0] == name] for name in GROUPS]


def test_running_sums_and_maxima_span_partitions(score_table, scores):
    for operator, combine in (ranking.with_running_sums, None), (
        ranking.with_running_maxima,
        max,
    ):
        expected = [
            (*row, running_value)
            for rows in split_by_group(scores)
            for row, running_value in zip(
                rows, accumulate((runs for *_, runs in rows), combine)
            )
        ]
        assert_rows_equal(
            operator(score_table, ["name"], ["step"], {"so_far": F.col("runs")}),
            expected,
        )


def test_global_row_number_follows_descending_order(score_table, scores):
    numbered_df = ranking.with_row_number(score_table, [], [F.desc("step")], "position")
    assert_rows_equal(numbered_df, [(*row, 600 - row[1]) for row in scores])


@pytest.mark.parametrize(("length", "block_rows"), [(10, 16), (10, 3), (1, 16)])
def test_rolling_sums_span_blocks(score_table, scores, length, block_rows):
    numbered_df = ranking.with_row_number(score_table, ["name"], ["step"], "position")
    sum_columns = {"form": F.col("runs")}
    result_df = ranking.with_rolling_sums(
        numbered_df, ["name"], "position", length, sum_columns, block_rows
    )
    expected = [
        (*row, position, sum(runs for *_, runs in rows[:position][-length:]))
        for rows in split_by_group(scores)
        for position, row in enumerate(rows, 1)
    ]
    assert_rows_equal(result_df, expected)


def test_ties_share_a_rank_and_nulls_sort_last(score_table, scores):
    with_nulls_df = score_table.withColumn("runs", F.nullif("runs", F.lit(8)))
    result_df = ranking.with_preceding_row_count(
        with_nulls_df, ["name"], "runs"
    ).select("step", "rows_ahead")
    expected = [
        (step, sum(other_runs < runs for *_, other_runs in rows))
        for rows in split_by_group(scores)
        for _, step, runs in rows
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("pushed_down_up_to", ["1000", "2"])
def test_top_n_per_group_with_and_without_limit_pushdown(
    score_table, scores, configure, pushed_down_up_to
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": pushed_down_up_to})
    expected = [
        (*row, rank)
        for rows in split_by_group(scores)
        for rank, row in enumerate(rows[:5], 1)
    ]
    assert_rows_equal(
        ranking.top_n_per_group(score_table, ["name"], ["step"], 5), expected
    )


def test_wickets_down_counts_earlier_dismissals_in_innings(spark, odd_dir, many_tasks):
    deliveries_df = LeagueReader(spark, odd_dir).deliveries.select(
        *BALL_KEY, "dismissal_kind"
    )
    rows = deliveries_df.collect()
    dismissal_keys = {
        row[:4] for row in rows if None not in tuple(row) and row.dismissal_kind != "NA"
    }

    def count_wickets_down(ball_key):
        return (
            0
            if None in ball_key
            else sum(ball_key[:2] < key < ball_key for key in dismissal_keys)
        )

    assert_rows_equal(
        with_wickets_down(deliveries_df),
        [(*row, count_wickets_down(row[:4])) for row in rows],
    )


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(100)] + [
        (399, node) for node in range(200, 399)
    ]
    edges += [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)
    ] + [(7, 7)]
    nodes_df = spark.range(620)
    result_df = with_connected_component(
        nodes_df, "id", make_df(spark, edges * 2, "a long, b long"), "root"
    )
    expected = [
        (node, min(component))
        for component in components(range(620), edges)
        for node in component
    ]
    assert_rows_equal(result_df, expected)


def _make_gaussian_points(rng, count, mean=0.0, width=1.0):
    return [[rng.gauss(mean, width) for _ in range(4)] for _ in range(count)]


def _make_grid_points(rng, count):
    return [[rng.randrange(3) / 10 for _ in range(4)] for _ in range(count)]


POINT_DISTRIBUTIONS = {
    "dense core and outliers": lambda rng: (
        _make_gaussian_points(rng, 40)
        + _make_gaussian_points(rng, 20, width=0.01)
        + _make_gaussian_points(rng, 5, 9),
        _make_gaussian_points(rng, 300) + _make_gaussian_points(rng, 200, width=0.01),
    ),
    "ties and shared spots": lambda rng: (
        _make_grid_points(rng, 40),
        _make_grid_points(rng, 60) + [[0.1] * 4] * 90,
    ),
    "fewer candidates than wanted": lambda rng: (
        _make_gaussian_points(rng, 5),
        _make_gaussian_points(rng, 2),
    ),
    "one spot only": lambda rng: ([[1.0] * 4], [[1.0] * 4] * 20),
}


@pytest.mark.parametrize("layout", POINT_DISTRIBUTIONS)
def test_nearest_neighbours_match_brute_force_search(spark, layout):
    query_points, candidates = (
        list(enumerate(points))
        for points in POINT_DISTRIBUTIONS[layout](random.Random(4))
    )
    result_df = find_nearest_neighbours(
        make_df(spark, query_points, "seeker int, point array<double>"),
        make_df(spark, candidates, "neighbour int, point array<double>"),
        dimensions=4,
        k=3,
        cell_size=16,
    )
    expected = []
    for query_id, query_point in query_points:
        nearest = sorted(
            candidates, key=lambda c: (round(math.dist(query_point, c[1]), 11), c[0])
        )[:3]
        expected += [
            (query_id, rank, neighbour_id, math.dist(query_point, neighbour_point))
            for rank, (neighbour_id, neighbour_point) in enumerate(nearest, 1)
        ]
    assert_rows_equal(result_df, expected)


def _slow_converging_step(state):
    """Move ``value`` 0.1% of the way to ``id``, so plain iteration needs thousands of passes."""
    residual = F.col("id") - F.col("value")
    return state.withColumns(
        {"proposal": F.col("value") + residual / 1000, "error": F.abs(residual)}
    )


def test_accelerated_solver_converges_in_few_passes(spark):
    initial_df = spark.range(5).withColumn("value", F.lit(0.0))
    solution_df = fixed_point.solve(
        initial_df, _slow_converging_step, tolerance=1e-4, max_passes=8
    )
    assert dict(solution_df.collect()) == pytest.approx(
        {n: n for n in range(5)}, abs=1e-4
    )


def test_solver_raises_when_not_converged(spark):
    initial_df = spark.range(5).withColumn("value", F.lit(0.0))
    with pytest.raises(ArithmeticError):
        fixed_point.solve(
            initial_df, _slow_converging_step, tolerance=1e-4, max_passes=1
        )
