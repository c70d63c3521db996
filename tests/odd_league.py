"""Generate a small league dataset of schema-valid edge cases.

All data is synthetic, including the corrupt CSV records. Keys are skewed: one batter, one bowler,
one match and one venue each account for about a third of their table. Every column has nulls, rows
and IDs are duplicated, and names may be empty, 'NA', or differ only in case, whitespace or Unicode
form.
"""

import random
from datetime import date, datetime, timedelta, timezone
from functools import cache

from creasebook.schemas import BALL_KEY
from tests.builders import format_csv_line, make_csv_records

PLAYERS = [
    "A Ash",
    "a  ash",
    "B Bé",
    "B Bé",
    'C "Cy", Jr',
    " D Day ",
    "E\nEve",
    "Ｆ Wide",
    "\U0001d406 Bold",
    "NA",
    "",
    None,
]
TEAMS = ["Ants", "ants ", "Bees", "Cats", "NA"]
VENUES = [
    "Eden Gardens",
    "Eden Gardens",
    "eden gardens",
    'The "Mill", North',
    "Oval\r\nGate 2",
    "",
]
DISMISSALS = [
    "caught",
    "Caught",
    "bowled",
    "run out",
    "stumped",
    "retired hurt",
    "NA",
    "NA",
    "",
]
MATCH_IDS = [-1, 0, *range(5_000_000_000, 5_000_000_038)]
START = datetime(2020, 4, 1, 10, tzinfo=timezone.utc)


@cache
def odd_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    matches = _with_duplicates(
        rng, [_make_match(rng, id_) for id_ in MATCH_IDS[:-3] + MATCH_IDS[4:8]]
    )
    deliveries = _with_duplicates(
        rng, [_make_ball(rng) for _ in range(12_000)] + _make_extreme_balls(rng)
    )
    revisions = [
        {
            "revision_id": revision_id,
            "revised_at": START + timedelta(days=rng.randrange(3)),
        }
        | _make_match(rng, rng.choice([None, 77, *MATCH_IDS[::3]]))
        for revision_id in rng.sample(range(100), 40)
    ]
    prices = map(float, "20 20 55.5 300 55.5 nan inf 0 -5 90 20".split())
    return {
        "deliveries": deliveries,
        "league_matches": matches,
        "delivery_csv": _make_csv_files(rng, "deliveries", deliveries),
        "match_csv": _make_csv_files(rng, "league_matches", matches),
        "ball_feed": _with_duplicates(
            rng, [_make_message(rng, message_id) for message_id in range(2_500)]
        ),
        "match_revisions": _with_duplicates(rng, revisions),
        "player_values": [
            {"player": name, "auction_value": price}
            for name, price in zip([*PLAYERS[:-1], "Blank"], [None, *prices])
        ],
        "unavailable_players": [
            {"player": name} for name in ["a  ash", "a  ash", "NA", None, "X"]
        ],
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 20 + 1)
    return rng.sample(rows, len(rows))


def _with_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _choose_skewed(rng: random.Random, values: list):
    return values[0] if rng.random() < 0.3 else rng.choice(values)


def _make_match(rng: random.Random, match_id: int | None) -> dict:
    teams = rng.choices(TEAMS, k=2)
    row = {
        "match_id": match_id,
        "match_city": rng.choice(["Aton", "ATON", "NA", "", " "]),
        "match_date": date(
            rng.choice([2008, 2009, 2012, 2013, 2020]), 12, rng.randint(27, 31)
        ),
        "match_venue": rng.choice(VENUES),
        "match_neutral_venue": rng.choice([0, 0, 1]),
        "team1": teams[0],
        "team2": teams[1],
        "toss_winner": rng.choice(teams),
        "toss_decision": rng.choice(["bat", "field", "NA"]),
        "winner": rng.choice([*teams, "NA"]),
        "player_of_the_match": rng.choice(PLAYERS),
        "result": rng.choice(["runs", "wickets", "tie", "NA"]),
        "win_by_runs": rng.randrange(30),
        "dl_applied": rng.choice([0, 0, 0, 1]),
    }
    return _with_nulls(rng, row)


def _make_ball(rng: random.Random) -> dict:
    batsman_runs = rng.choice([0, 0, 0, 0, 1, 1, 1, 1, 2, 4, 5, 6, -1])
    extra_runs = rng.choice([0] * 9 + [1, 4])
    dismissal_kind = rng.choice(DISMISSALS) if rng.random() < 0.08 else None
    row = {
        "match_id": _choose_skewed(rng, MATCH_IDS),
        "inning": rng.choice([1, 1, 1, 2, 2, 2, 3, 0]),
        "over": rng.choice([*range(20), -1, 39]),
        "ball": rng.randrange(-1, 8),
        "batsman": _choose_skewed(rng, PLAYERS),
        "non_striker": rng.choice(PLAYERS),
        "bowler": _choose_skewed(rng, PLAYERS[::-1]),
        "batsman_runs": batsman_runs,
        "extra_runs": extra_runs,
        "total_runs": batsman_runs + extra_runs,
        "is_wicket": int(dismissal_kind is not None),
        "dismissal_kind": dismissal_kind,
        "player_dismissed": (
            rng.choice([*PLAYERS, "Only Out"]) if dismissal_kind else None
        ),
        "fielder": rng.choice(PLAYERS) if dismissal_kind else None,
        "extras": (
            rng.choice(["wides", "noballs", "byes", "NA"]) if extra_runs else None
        ),
        "batting_team": _choose_skewed(rng, TEAMS),
        "bowling_team": rng.choice(TEAMS),
    }
    return _with_nulls(rng, row)


def _make_extreme_balls(rng: random.Random) -> list[dict]:
    """Build deliveries covering all-null runs, a never-dismissed batter and int32 limits."""
    null_values = dict.fromkeys(
        ["batsman_runs", "extra_runs", "total_runs", "dismissal_kind"]
    )
    max_values = dict.fromkeys(
        ["over", "ball", "batsman_runs", "extra_runs", "total_runs"], 2**31 - 1
    )
    return [
        *(
            _make_ball(rng) | null_values | {"batsman": "Blank", "bowler": "Blank"}
            for _ in range(500)
        ),
        *(
            _make_ball(rng) | {"batsman": "Wall", "dismissal_kind": None}
            for _ in range(650)
        ),
        *(_make_ball(rng) | max_values | {"batsman": "Huge"} for _ in range(4)),
        _make_ball(rng)
        | {"over": -(2**31), "ball": -(2**31), "dismissal_kind": "bowled"},
    ]


def _make_message(rng: random.Random, message_id: int) -> dict:
    """Build a feed message, using five-minute steps so many timestamps hit exact boundaries."""
    ball = _make_ball(rng)
    bowled_at = START + timedelta(
        minutes=5 * rng.randrange(60), microseconds=rng.randrange(2)
    )
    is_void = rng.random() < 0.1
    return {
        "message_id": message_id,
        "sent_at": bowled_at
        + timedelta(minutes=rng.choice([-60, 0, 0, 10, 10.001, 3000])),
        "bowled_at": None if rng.random() < 0.04 else bowled_at,
        "is_void": is_void,
    } | ({name: ball[name] for name in BALL_KEY} if is_void else ball)


def _make_csv_files(rng: random.Random, table: str, rows: list[dict]) -> list[dict]:
    lines = [format_csv_line(table, row) for row in rows]
    valid_line = format_csv_line(table, {"match_id": 1})
    malformed_lines = [
        "",
        valid_line + ",x",
        valid_line + '"open',
        valid_line + 'a"b',
        "NA" + valid_line[1:],
        "1.0" + valid_line[1:],
    ]
    records = make_csv_records("archive.csv", lines[10:]) + make_csv_records(
        "small.csv", lines[:10]
    )
    for i, malformed_line in enumerate(malformed_lines):
        records += make_csv_records(
            f"spoilt {i}.csv", [*rng.sample(lines, 3), malformed_line]
        )
    return records + make_csv_records("header only.csv", [])
