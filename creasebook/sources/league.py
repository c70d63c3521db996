"""Read the input tables of a league archive, a directory with one ``<table>.parquet`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from creasebook import schemas
from creasebook.sources.files import build_file_stream_reader

TABLE_SCHEMAS = {
    "deliveries": schemas.DELIVERIES_SCHEMA,
    "league_matches": schemas.MATCHES_SCHEMA,
    "delivery_csv": schemas.CSV_RECORDS_SCHEMA,
    "match_csv": schemas.CSV_RECORDS_SCHEMA,
    "ball_feed": schemas.BALL_FEED_SCHEMA,
    "match_revisions": schemas.MATCH_REVISIONS_SCHEMA,
    "player_values": schemas.PLAYER_VALUES_SCHEMA,
    "unavailable_players": schemas.UNAVAILABLE_PLAYERS_SCHEMA,
}


@dataclass(frozen=True)
class LeagueReader:
    """Reads the tables in ``folder`` with their declared schemas. Each is a file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        reader = build_file_stream_reader(self.spark, files_per_batch).schema(
            TABLE_SCHEMAS[name]
        )
        # The braces make the path a glob, the only way a streaming source accepts a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    @property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @property
    def matches(self) -> DataFrame:
        return self.table("league_matches")

    @property
    def player_values(self) -> DataFrame:
        return self.table("player_values")

    @property
    def unavailable_players(self) -> DataFrame:
        return self.table("unavailable_players")
