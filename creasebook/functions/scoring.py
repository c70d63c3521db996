"""Column expressions that classify a ball by result, innings phase and dismissal."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value placeholder that some scorers use instead of an empty field.
NA = "NA"

# Last over of each phase of a Twenty20 innings. Overs are zero-indexed.
LAST_POWERPLAY_OVER = 5
LAST_MIDDLE_OVER = 14
LAST_OVER = 19

BALLS_PER_OVER = 6
WICKETS_PER_INNINGS = 10


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def is_valid_name(column: str) -> Column:
    """Return true where the name is not null, the empty string or 'NA'."""
    return F.col(column).isNotNull() & ~F.col(column).isin("", NA)


def is_dismissal(exclude_na: bool = True) -> Column:
    """Return true for a ball with a dismissal; never null.

    With ``exclude_na=False``, any non-null ``dismissal_kind`` counts, including the string 'NA'.
    The shortlists use this rule, which is correct for data loaded with 'NA' parsed as null.
    """
    kind = F.col("dismissal_kind")
    return kind.isNotNull() & (kind != NA) if exclude_na else kind.isNotNull()


def is_boundary() -> Column:
    """Return true for a ball that yields four or more runs, including extras."""
    return F.col("total_runs") >= 4


def is_dot() -> Column:
    """Return true for a ball that yields no runs, whether or not it takes a wicket."""
    return F.col("total_runs") == 0


def ball_result() -> Column:
    """Classify a ball as 'boundary', 'dot' or 'other'. Null runs map to 'other'."""
    return F.when(is_boundary(), "boundary").when(is_dot(), "dot").otherwise("other")


def in_regular_play() -> Column:
    """Return true within the twenty overs of the two main innings, excluding super overs."""
    return F.col("inning").isin(1, 2) & F.col("over").between(0, LAST_OVER)


def phase() -> Column:
    """Classify a ball in regular play as 'powerplay', 'middle' or 'death'."""
    over = F.col("over")
    return (
        F.when(over <= LAST_POWERPLAY_OVER, "powerplay")
        .when(over <= LAST_MIDDLE_OVER, "middle")
        .otherwise("death")
    )
