"""Schemas of the input tables.

Column order matters, because CSV fields are mapped by position. All columns are nullable and no key
constraints are enforced: orphan rows, duplicate rows and duplicate ids are all valid input.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_INSTANT = TimestampType()


def _fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


MATCHES_SCHEMA = StructType(
    _fields(
        match_id=_LONG,
        match_city=_TEXT,
        match_date=DateType(),
        player_of_the_match=_TEXT,
        match_venue=_TEXT,
        match_neutral_venue=_INT,
        team1=_TEXT,
        team2=_TEXT,
        toss_winner=_TEXT,
        toss_decision=_TEXT,
        winner=_TEXT,
        result=_TEXT,
        win_by_runs=_INT,
        win_by_wickets=_INT,
        match_tied=_INT,
        result_margin=_INT,
        eliminator_match=_TEXT,
        method=_TEXT,
        dl_applied=_INT,
        umpire1=_TEXT,
        umpire2=_TEXT,
    )
)

DELIVERIES_SCHEMA = StructType(
    _fields(
        match_id=_LONG,
        inning=_INT,
        over=_INT,
        ball=_INT,
        batsman=_TEXT,
        non_striker=_TEXT,
        bowler=_TEXT,
        batsman_runs=_INT,
        extra_runs=_INT,
        total_runs=_INT,
        is_wicket=_INT,
        dismissal_kind=_TEXT,
        player_dismissed=_TEXT,
        fielder=_TEXT,
        extras=_TEXT,
        batting_team=_TEXT,
        bowling_team=_TEXT,
    )
)

# One row per raw, unparsed CSV record. Record 1 is the header.
CSV_RECORDS_SCHEMA = StructType(
    _fields(file_name=_TEXT, record_no=_LONG, record_text=_TEXT)
)

# One row per live scoring message, ordered by message_id. A void message deletes its delivery.
BALL_FEED_SCHEMA = StructType(
    _fields(
        message_id=_LONG, sent_at=_INSTANT, bowled_at=_INSTANT, is_void=BooleanType()
    )
    + DELIVERIES_SCHEMA.fields
)

# One row per corrected or late-arriving match record, which fully replaces the previous version.
MATCH_REVISIONS_SCHEMA = StructType(
    _fields(revision_id=_LONG, revised_at=_INSTANT) + MATCHES_SCHEMA.fields
)

PLAYER_VALUES_SCHEMA = StructType(_fields(player=_TEXT, auction_value=DoubleType()))

UNAVAILABLE_PLAYERS_SCHEMA = StructType(_fields(player=_TEXT, reason=_TEXT))

INNINGS_KEY = ("match_id", "inning")
BALL_KEY = (*INNINGS_KEY, "over", "ball")
