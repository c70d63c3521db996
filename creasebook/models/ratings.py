"""Opposition-adjusted ratings for players and teams.

Each rating depends on the opponents' ratings, so all are solved together by iteratively joining to
the head-to-head totals. Solving in log space keeps ratings positive and makes the tolerance
relative.

Both systems are diagonally dominant by the weight of their prior. An equation's residual divided by
that weight therefore bounds the remaining error to first order, and is the convergence criterion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creasebook.functions import metrics
from creasebook.functions.scoring import all_not_null
from creasebook.operators import fixed_point
from creasebook.operators.joins import join_lookup
from creasebook.sources.scratch import cached, materialize


def fit_opposition_adjusted_ratings(
    deliveries: DataFrame, prior_balls: float = 120, tolerance: float = 5e-4
) -> DataFrame:
    """Fit batting and bowling ratings: runs per ball relative to the opposition's expected rate.

    1 is average; higher is better for batting and lower for bowling. ``prior_balls`` average balls
    are added to each player's totals, which shrinks small samples towards 1. The result is empty if
    no runs were scored.
    """
    matchups = materialize(
        deliveries.filter(
            all_not_null(["batsman", "bowler"]) & (F.col("batsman_runs") >= 0)
        )
        .groupBy("batsman", "bowler")
        .agg(metrics.balls().alias("balls"), metrics.runs_scored().alias("runs")),
        "duels",
    )
    mean_rate = matchups.agg(F.sum("runs") / F.sum("balls")).first()[0]
    if not mean_rate:
        matchups, mean_rate = matchups.filter(F.lit(False)), 1.0

    batters, bowlers = (
        _aggregate_player_totals(matchups, role) for role in ("batsman", "bowler")
    )
    pairs = matchups.drop("runs")
    for role, player_totals in ("batsman", batters), ("bowler", bowlers):
        id_lookup = player_totals.select("player", "id").toDF(role, f"{role}_id")
        pairs = join_lookup(pairs, id_lookup, [role]).drop(role)
    pairs = materialize(pairs, "numbered-duels")
    batting_pairs = _partition_by_opponent(
        pairs.select("batsman_id", "bowler_id", "balls")
    )
    bowling_pairs = _partition_by_opponent(
        pairs.select("bowler_id", "batsman_id", "balls")
    )

    def rate_players(
        players: DataFrame, player_pairs: DataFrame, opponents: DataFrame
    ) -> DataFrame:
        """Compute ratings for ``players`` from the current ``rating`` of their opponents."""
        ratings = opponents.select(F.col("id").alias("opponent"), "rating")
        exposures = (
            player_pairs.join(ratings.hint("shuffle_hash"), "opponent")
            .groupBy("id")
            .agg(
                (F.sum(F.col("balls") * F.col("rating")) + prior_balls).alias(
                    "exposure"
                )
            )
        )
        rating = (F.col("runs") / mean_rate + prior_balls) / F.col("exposure")
        return exposures.join(players.hint("shuffle_hash"), "id").withColumn(
            "rating", rating
        )

    def rate_batters(state: DataFrame) -> DataFrame:
        return rate_players(
            batters, batting_pairs, state.withColumn("rating", F.exp("value"))
        )

    def step(state: DataFrame) -> DataFrame:
        proposal = F.ln("rating")
        error = F.abs(proposal - F.col("value")) * F.col("exposure") / prior_balls
        return rate_players(state, bowling_pairs, rate_batters(state)).select(
            *state.columns, proposal.alias("proposal"), error.alias("error")
        )

    initial_state = bowlers.select("id", "runs", F.lit(0.0).alias("value"))
    with cached(batting_pairs), cached(bowling_pairs):
        solution = fixed_point.solve(initial_state, step, tolerance)
        batting = materialize(rate_batters(solution), "batting-ratings")
        bowling = materialize(
            rate_players(bowlers, bowling_pairs, batting), "bowling-ratings"
        )
    metric_columns = "balls", "runs", "rating"
    return (
        batting.select("player", F.lit("batting"), *metric_columns)
        .union(bowling.select("player", F.lit("bowling"), *metric_columns))
        .toDF("player", "discipline", *metric_columns)
    )


def _aggregate_player_totals(matchups: DataFrame, role: str) -> DataFrame:
    """Sum ``balls`` and ``runs`` per ``player`` and add a surrogate ``id`` for cheaper shuffles."""
    totals = matchups.groupBy(F.col(role).alias("player")).agg(
        F.sum("balls").alias("balls"), F.sum("runs").alias("runs")
    )
    return materialize(
        totals.withColumn("id", F.monotonically_increasing_id()), "records"
    )


def _partition_by_opponent(pairs: DataFrame) -> DataFrame:
    """Repartition by opponent so that, once cached, each iteration's join shuffles only the ratings.

    Skew is limited: an opponent has one row per player faced, regardless of the number of balls.
    """
    num_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.toDF("id", "opponent", "balls").repartition(num_partitions, "opponent")


def aggregate_head_to_head(matches: DataFrame) -> DataFrame:
    """Count ``games`` and ``wins`` per ``team`` and ``opponent`` after deduplicating matches."""
    match_columns = ("match_id", "team1", "team2", "winner")
    home = F.col("team1")
    away = F.col("team2")
    winner = F.col("winner")
    team_pairs = F.array(
        F.struct(home.alias("team"), away.alias("opponent")),
        F.struct(away.alias("team"), home.alias("opponent")),
    )
    return (
        matches.filter(
            all_not_null(match_columns) & (home != away) & winner.isin(home, away)
        )
        .select(*match_columns)
        .distinct()
        .select("winner", F.inline(team_pairs))
        .groupBy("team", "opponent")
        .agg(
            F.count("*").alias("games"),
            F.count_if(winner == F.col("team")).alias("wins"),
        )
    )


def fit_team_strength_ratings(
    matches: DataFrame, prior_games: float = 10, tolerance: float = 4e-3
) -> DataFrame:
    """Fit Bradley-Terry strengths, where strength s beats strength t with probability s / (s + t).

    The prior gives every team ``prior_games`` against a team of strength 1, half of them wins. This
    fixes the scale and keeps an unbeaten team's strength finite.
    """
    head_to_head = materialize(aggregate_head_to_head(matches), "fixtures")
    strength = F.exp("value")
    opp_strength = F.exp("opponent_value")
    win_prob = strength / (strength + opp_strength)
    prior_win_prob = strength / (strength + 1)

    def step(state: DataFrame) -> DataFrame:
        """Take one Newton step per team, damped so its strength changes by at most a factor of e."""
        log_strengths = state.select("team", "value")
        rated_pairs = join_lookup(head_to_head, log_strengths, ["team"])
        expected_wins = (
            join_lookup(
                rated_pairs,
                log_strengths.toDF("opponent", "opponent_value"),
                ["opponent"],
            )
            .groupBy("team")
            .agg(
                F.sum(F.col("games") * win_prob).alias("expected"),
                F.sum(F.col("games") * win_prob * (1 - win_prob)).alias("slope"),
            )
        )
        residual = (
            F.col("wins") - F.col("expected") + prior_games * (0.5 - prior_win_prob)
        )
        prior_slope = prior_games * prior_win_prob * (1 - prior_win_prob)
        return expected_wins.join(state, "team").select(
            *state.columns,
            (F.col("value") + F.tanh(residual / (F.col("slope") + prior_slope))).alias(
                "proposal"
            ),
            (F.abs(residual) / prior_slope).alias("error"),
        )

    initial_state = head_to_head.groupBy("team").agg(
        F.sum("games").alias("games"),
        F.sum("wins").alias("wins"),
        F.lit(0.0).alias("value"),
    )
    solution = fixed_point.solve(initial_state, step, tolerance)
    return solution.select("team", "games", "wins", strength.alias("strength"))
