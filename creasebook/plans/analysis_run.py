"""The whole analysis in one run: CSV files in; stored tables, six shortlists and eight reports out.

Every step publishes its output whole or not at all and is skipped once that output exists, so a run
that was stopped is finished by starting it again. The output folder holds:

* ``league_matches`` and ``deliveries``, each beside a ``_bad_records`` table of what was rejected;
* ``deliveries_v02`` and ``deliveries_v03``;
* ``results/<name>``, a table for each shortlist and report, its order kept in ``position``;
* ``exports/<name>``, each shortlist as CSV with a header.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.auction import shortlists
from creasebook.concurrency import run_concurrently
from creasebook.operators.ranking import (
    desc_nulls_first,
    asc_nulls_last,
    with_row_number,
)
from creasebook.plans import derived_tables
from creasebook.plans.loading import CsvInput
from creasebook.reports import league, venues
from creasebook.sources.csv_export import export_csv
from creasebook.sources.files import Location
from creasebook.sources.scratch import materialize
from creasebook.sources.warehouse import Warehouse
from creasebook.table_names import (
    DELIVERIES,
    LABELLED_DELIVERIES,
    MATCHES,
    VENUE_DELIVERIES,
)


@dataclass(frozen=True, eq=False)
class _Result:
    """A shortlist or report. Without an ``order`` it is a single row of figures.

    A report that ``grows`` with the data has two columns, a name and a count.
    """

    name: str
    rows: DataFrame
    order: Sequence[Column] | None = None
    is_shortlist: bool = False
    grows: bool = False


def run_analysis(
    spark: SparkSession,
    source: CsvInput,
    output: str,
    venue: str = venues.DEFAULT_VENUE,
) -> DataFrame:
    """Run or finish the analysis in ``output``, and return a summary of all its results.

    The summary has a row for each result row: its ``report`` and ``position``, its first column as
    ``label`` and its last as ``value``.
    """
    warehouse = Warehouse(spark, output)
    warehouse.claim({**asdict(source), "venue": venue})
    matches, deliveries = source.load_into(warehouse)
    if "season" not in deliveries.columns:
        deliveries = derived_tables.backfill_season(warehouse, matches)
    derived_tables.create_labelled_table(warehouse, deliveries, "ignore")
    derived_tables.create_venue_table(warehouse, matches, "ignore")

    results = _build_report_specs(warehouse, venue)
    ranked = _rank_large_reports([result for result in results if result.grows])
    summaries = run_concurrently(
        spark, lambda result: _publish(warehouse, result, ranked), results
    )
    return reduce(DataFrame.union, summaries)


def _build_report_specs(warehouse: Warehouse, venue: str) -> list[_Result]:
    matches = warehouse[MATCHES].read()
    balls = warehouse[DELIVERIES].read()
    labelled = warehouse[LABELLED_DELIVERIES].read()
    scoring = venues.aggregate_scoring_by_venue_year(warehouse[VENUE_DELIVERIES].read())

    def shortlist(job: Callable, tables: list[DataFrame], *order: Column) -> _Result:
        return _Result(job.__name__, job(*tables), order, is_shortlist=True)

    def league_table(job: Callable, *arguments: object, grows: bool = False) -> _Result:
        rows = job(*arguments)
        return _Result(
            job.__name__, rows, [desc_nulls_first(rows.columns[-1])], grows=grows
        )

    both_rates = desc_nulls_first("batting_strike_rate"), asc_nulls_last(
        "bowling_strike_rate"
    )
    return [
        shortlist(
            shortlists.aggressive_batters, [balls], desc_nulls_first("strike_rate")
        ),
        shortlist(
            shortlists.anchor_batters, [balls, matches], desc_nulls_first("average")
        ),
        shortlist(
            shortlists.hard_hitters,
            [balls, matches],
            desc_nulls_first("total_boundary_runs"),
        ),
        shortlist(
            shortlists.economical_bowlers, [balls], asc_nulls_last("economy_rate")
        ),
        shortlist(
            shortlists.wicket_taking_bowlers, [balls], asc_nulls_last("strike_rate")
        ),
        shortlist(shortlists.all_rounders, [balls], *both_rates),
        _Result("host_city_count", league.host_city_count(matches)),
        _Result("boundary_dot_totals", league.boundary_dot_totals(labelled)),
        league_table(league.boundaries_by_team, labelled, grows=True),
        league_table(league.dot_balls_by_team, labelled, grows=True),
        _Result(
            "dismissals_by_kind", league.dismissals_by_kind(balls), order=[], grows=True
        ),
        league_table(league.top_extras_bowlers, balls),
        league_table(venues.runs_by_venue, scoring, grows=True),
        league_table(venues.venue_runs_by_year, scoring, venue),
    ]


def _rank_large_reports(reports: Sequence[_Result]) -> DataFrame:
    """Number the rows of all reports that grow with the data in one distributed sort."""
    stacked = [
        result.rows.toDF("label", "value").withColumns(
            {
                "report": F.lit(result.name),
                "merit": F.col("value") if result.order else F.lit(0),
            }
        )
        for result in reports
    ]
    order = [desc_nulls_first("merit"), asc_nulls_last("label")]
    ranked = with_row_number(
        reduce(DataFrame.union, stacked), ["report"], order, "position"
    )
    return materialize(ranked, "ranked-reports")


def _publish(warehouse: Warehouse, result: _Result, ranked: DataFrame) -> DataFrame:
    """Store and export one result unless that is done, and return its part of the summary."""
    table = warehouse[f"results/{result.name}"]
    if not table.exists():
        table.write(_with_positions(result, ranked))
    stored = table.read()

    export = f"{warehouse.folder}/exports/{result.name}"
    if result.is_shortlist and not Location(warehouse.spark, export).exists():
        # A shortlist is ten rows, and is handed over as one ordered file.
        export_csv(
            stored.coalesce(1).sortWithinPartitions("position").drop("position"), export
        )

    columns = result.rows.columns
    if result.order is None:
        figures = F.map_from_arrays(F.lit(columns), F.array(*columns))
        lines = stored.select(F.posexplode(figures)).select(
            F.col("pos") + 1, "key", "value"
        )
    else:
        lines = stored.select("position", columns[0], columns[-1])
    return lines.toDF("position", "label", "value").select(
        F.lit(result.name).alias("report"),
        F.col("position").cast("int"),
        F.col("label").cast("string"),
        F.col("value").cast("double"),
    )


def _with_positions(result: _Result, ranked: DataFrame) -> DataFrame:
    if result.order is None:
        return result.rows
    if result.grows:
        own = ranked.filter(F.col("report") == result.name).select(
            "label", "value", "position"
        )
        return own.toDF(*result.rows.columns, "position")
    # A top-k list, or one row per year.
    order = [*result.order, asc_nulls_last(result.rows.columns[0])]
    few_rows = result.rows.repartition(1).sortWithinPartitions(*order)
    return few_rows.withColumn("position", F.monotonically_increasing_id() + 1)
