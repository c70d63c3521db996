"""Allocate the auction budget as a spending limit for each target player."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.auction.categories import (
    Category,
    top_n_per_category,
    standard_categories,
)
from creasebook.operators.totals import compute_career_stats
from creasebook.players.profiles import (
    filter_available_players,
    has_valid_price,
    compute_recent_form,
    with_auction_value,
)
from creasebook.quality.cleaning import People, clean_matches
from creasebook.reports.teams import compute_team_needs
from creasebook.sources.scratch import materialize
from creasebook.thresholds import BASE_PRICE, PRIORITY_PLACES, ShortlistThresholds

DEFAULT_PURSE = 9000.0

# Weights of the additional team needs a category covers, besides the need with the same name.
_CATEGORY_OVERLAP_WEIGHTS = {
    "hard_hitters": {"aggressive_batters": 1.0},
    "all_rounders": {"aggressive_batters": 0.5, "wicket_taking_bowlers": 0.5},
}

# Prior for the form factor: a player with no recent balls is valued at this fraction of their career
# performance. The prior has the same weight as this many observed balls.
_INACTIVE_FORM_FACTOR = 0.75
_INACTIVE_FORM_BALLS = 60


def player_spending_limits(
    deliveries: DataFrame,
    matches: DataFrame,
    player_values: DataFrame,
    unavailable_players: DataFrame,
    purse: float = DEFAULT_PURSE,
    places: int = PRIORITY_PLACES,
    team: str | None = None,
    marks: ShortlistThresholds = ShortlistThresholds(),
) -> DataFrame:
    """Compute the maximum bid for each available shortlisted player.

    Buying any ``places`` players of each category at their limits never costs more than ``purse``.
    Each player appears once, in the category where they rank best. Every limit covers the base
    price, and the rest of the purse is allocated to the priority targets in proportion to the
    product of four factors:

    * ``performance``: the category's metric relative to the median of its shortlist;
    * ``form``: the last two seasons relative to the whole career;
    * the square root of ``auction_value``, a proxy for competing bids;
    * ``need``: what ``team`` lacked in its latest season. For a new franchise, omit ``team`` to
      use the needs of all existing teams.

    A non-priority target's limit is capped at the lowest priority limit in its category.

    Because the result drives spending, the input is cleaned first: names are resolved to player
    identities, matches are deduplicated, and the string 'NA' never counts as a dismissal. Players
    who share a name are priced separately, ignoring the value listed for that name, and are all
    excluded if the name is listed as unavailable.
    """
    categories = standard_categories(marks)
    if purse < BASE_PRICE * places * len(categories):
        raise ValueError(
            f"a purse of {purse} cannot pay the base price for every place"
        )

    people = People.of(deliveries, matches)
    matches = clean_matches(matches)
    career_stats = compute_career_stats(
        deliveries, matches, exclude_na=True, rename=people.rename
    )
    recent_form = compute_recent_form(
        deliveries, matches, exclude_na=True, rename=people.rename
    )
    named_players = career_stats.filter(F.col("player").isNotNull())
    available_players = filter_available_players(
        named_players, people.named_in(unavailable_players)
    )
    shortlisted = top_n_per_category(available_players, categories, marks.list_length)
    targets = with_auction_value(shortlisted, people.values(player_values))
    factors = _with_performance_and_form(targets, recent_form, categories).withColumn(
        "need",
        _need_factor(
            compute_team_needs(deliveries, matches, people.rename), categories, team
        ),
    )
    # From here on the data is small: at most one row per shortlist position.
    return _allocate_purse(
        materialize(_deduplicate_targets(factors), "auction-targets"), purse, places
    )


def _with_performance_and_form(
    targets: DataFrame, recent_form: DataFrame, categories: Sequence[Category]
) -> DataFrame:
    """Add each target's ``performance`` and ``form`` factors, from 0.5 to 2; higher is better."""
    is_batting = F.col("category").isin(
        [category.name for category in categories if category.maximise]
    )

    def clamp_ratio(ratio: Column) -> Column:
        return F.least(
            F.greatest(F.coalesce(ratio, F.lit(1.0)), F.lit(0.5)), F.lit(2.0)
        )

    def select_by_discipline(
        batting_col: str, bowling_col: str, prefix: str = ""
    ) -> Column:
        return F.when(is_batting, F.col(prefix + batting_col)).otherwise(
            F.col(prefix + bowling_col)
        )

    rate_cols = "batting_strike_rate", "economy_rate"
    recent_rate = select_by_discipline(*rate_cols, "recent.")
    career_rate = select_by_discipline(*rate_cols)
    trend = clamp_ratio(
        F.when(is_batting, F.try_divide(recent_rate, career_rate)).otherwise(
            F.try_divide(career_rate, recent_rate)
        )
    )
    recent_balls = F.zeroifnull(
        select_by_discipline("total_balls_faced", "total_balls_bowled", "recent.")
    )
    form = (recent_balls * trend + _INACTIVE_FORM_BALLS * _INACTIVE_FORM_FACTOR) / (
        recent_balls + _INACTIVE_FORM_BALLS
    )

    # A null metric means a batter who was never dismissed, or a bowler with no wickets.
    metric = F.col("metric_value")
    median = F.median(metric).over(Window.partitionBy("category"))
    relative_diff = F.when(metric.isNull(), 1.0).otherwise(
        F.try_divide(metric - median, F.abs(median))
    )
    performance = clamp_ratio(
        F.when(is_batting, 1 + relative_diff).otherwise(1 - relative_diff)
    )

    nested_recent_form = recent_form.select(
        "player", F.struct(*recent_form.columns).alias("recent")
    )
    return targets.join(nested_recent_form, "player", "left").select(
        "category",
        "rank",
        "player",
        "auction_value",
        performance.alias("performance"),
        form.alias("form"),
    )


def _need_factor(
    needs: DataFrame, categories: Sequence[Category], team: str | None
) -> Column:
    """Return 1 plus the weighted fraction of teams whose latest need the row's category covers."""
    filtered_needs = needs.filter(F.col("team") == team) if team else needs
    latest_needs = filtered_needs.groupBy("team").agg(
        F.max_by("need", "season").alias("need")
    )
    # Safe to collect: at most one row for each of the four needs.
    team_count_by_need = dict(latest_needs.groupBy("need").count().collect())
    if team and not team_count_by_need:
        raise ValueError(f"{team!r} has played no season")
    team_count = sum(team_count_by_need.values()) or 1

    map_entries = []
    for name in (category.name for category in categories):
        need_weights = {name: 1.0} | _CATEGORY_OVERLAP_WEIGHTS.get(name, {})
        share = (
            sum(
                team_count_by_need.get(need, 0) * weight
                for need, weight in need_weights.items()
            )
            / team_count
        )
        map_entries += [F.lit(name), F.lit(1 + share)]
    return F.create_map(*map_entries)[F.col("category")]


def _deduplicate_targets(targets: DataFrame) -> DataFrame:
    """Keep each player's best-ranked row, then re-rank each category to close the gaps."""
    player_row_number = F.row_number().over(
        Window.partitionBy("player").orderBy("rank", "category")
    )
    category_rank = F.row_number().over(Window.partitionBy("category").orderBy("rank"))
    return (
        targets.withColumn("choice", player_row_number)
        .filter("choice = 1")
        .withColumn("rank", category_rank)
    )


def _allocate_purse(targets: DataFrame, purse: float, places: int) -> DataFrame:
    category_window = Window.partitionBy("category")
    valid_price = F.when(has_valid_price(), F.col("auction_value"))
    imputed_price = F.coalesce(
        valid_price, F.avg(valid_price).over(category_window), F.lit(BASE_PRICE)
    )
    weighted_targets = targets.withColumns(
        {
            "is_priority": F.col("rank") <= places,
            "worth": F.sqrt(imputed_price)
            * F.col("performance")
            * F.col("form")
            * F.col("need"),
        }
    )
    priority_count, total_weight = (
        weighted_targets.filter("is_priority").agg(F.count("*"), F.sum("worth")).first()
    )
    allocation = BASE_PRICE + (purse - BASE_PRICE * priority_count) * F.col("worth") / (
        total_weight or 1.0
    )
    min_priority_allocation = F.min(F.when(F.col("is_priority"), allocation)).over(
        category_window
    )
    limit = F.when(F.col("is_priority"), allocation).otherwise(
        F.least(allocation, min_priority_allocation)
    )
    return weighted_targets.select(
        "category",
        "rank",
        "player",
        "is_priority",
        "auction_value",
        "performance",
        "form",
        "need",
        (F.floor(limit * 100) / 100).alias("spending_limit"),
    )
