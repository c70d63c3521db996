"""Small synthetic test corpora. All text is generated from random syllables."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu za ñé öß".split()

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row text_hash row_hash shard entry node group copy score size hash item kept start block target
    n_words words lines failed occupied_slot spans labels host rule probes epoch weight
""".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_documents() -> list[Document]:
    """Return nulls, empty, blank, short and very long texts, duplicate rows and duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "a\xa0b c\x1fd\x85e \x00 😀 İ ΑΣ é"),
        (9007, generate_text(907, 60_000)),
        (9008, generate_text(908, 70)),
        (9008, generate_text(908, 70)),
        (9009, generate_text(909, 70)),
        (9009, generate_text(910, 70)),
        (-(2**62), generate_text(911, 70)),
        (None, generate_text(912, 70)),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def table(
    spark: SparkSession, records: Iterable[tuple], **column_types: str
) -> DataFrame:
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in column_types.items()}
    )
    rows = [dict(zip(column_types, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(2)


def documents(spark: SparkSession, records: Iterable[Document]) -> DataFrame:
    return with_conflicting_columns(
        table(spark, records, doc_id="int64", text="string")
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
