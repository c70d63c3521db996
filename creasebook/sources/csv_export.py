"""CSV export with a header row, for use in spreadsheets and charting tools.

The round trip is lossless: commas, quotes, line breaks and surrounding whitespace are preserved.
Null is written as an empty field, and an empty string as a pair of quotes.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creasebook.sources.files import Location

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Compressed files are not splittable and are each read by a single task, so limit their size.
_ROWS_PER_COMPRESSED_FILE = 100_000


def export_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` to a new directory of CSV files, published only once the write completes.

    Files written with a ``compression`` codec such as 'gzip' or 'lz4' load like uncompressed ones.
    """
    target_dir = Location(df.sparkSession, path)
    if target_dir.exists():
        raise FileExistsError(f"{target_dir} already exists")
    staging_dir = target_dir.draft()
    writer = df.write.options(**_CSV_OPTIONS)
    if compression != "none":
        writer.options(
            compression=compression, maxRecordsPerFile=_ROWS_PER_COMPRESSED_FILE
        )
    writer.csv(str(staging_dir))
    staging_dir.publish_as(target_dir)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV directory written by ``export_csv``."""
    # Spark also reads quoted empty strings as null unless nullValue is set to something else.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
        )
        .csv(path)
    )
