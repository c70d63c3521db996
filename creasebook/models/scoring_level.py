"""Overall scoring rate per season. Rates rise over time, so models use this as their baseline."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.thresholds import ORDINARY_RUNS_PER_BALL


@dataclass(frozen=True)
class ScoringLevels:
    """Total balls and runs, keyed by season."""

    totals: dict[int, tuple[int, int]]

    @classmethod
    def of(cls, df: DataFrame) -> "ScoringLevels":
        """Sum ``balls`` and ``runs`` by season, collecting one row per year to the driver."""
        season_totals = (
            df.groupBy("season").agg(F.sum("balls"), F.sum("runs")).collect()
        )
        return cls(
            {season: (balls, runs) for season, balls, runs in sorted(season_totals)}
        )

    @property
    def latest(self) -> int:
        """The most recent season, or 0 if there is none."""
        return max(self.totals, default=0)

    def before(self, season: int) -> "ScoringLevels":
        return ScoringLevels(
            {s: totals for s, totals in self.totals.items() if s < season}
        )

    def overall(self) -> float:
        """Return runs per ball across all seasons, or the default rate if there are none."""
        if not self.totals:
            return ORDINARY_RUNS_PER_BALL
        balls, runs = map(sum, zip(*self.totals.values()))
        return runs / balls

    def by_season(self) -> Column:
        """Return runs per ball for each row's ``season``, or null for an unknown season."""
        rates = [runs / balls for balls, runs in self.totals.values()]
        rate_by_season = F.map_from_arrays(
            F.lit(list(self.totals)).cast("array<int>"),
            F.lit(rates).cast("array<double>"),
        )
        return F.try_element_at(rate_by_season, F.col("season"))

    def projected(self, season: int) -> float:
        """Project runs per ball for ``season`` by linear trend, clipped to the observed range."""
        if len(self.totals) < 3:
            return max(self.overall(), 0.0)
        balls, runs = np.array(list(self.totals.values()), dtype=float).T
        rates = runs / balls
        season_offsets = np.array(list(self.totals)) - season
        _, intercept = np.polyfit(season_offsets, rates, 1, w=np.sqrt(balls))
        return max(float(np.clip(intercept, rates.min(), rates.max())), 0.0)
