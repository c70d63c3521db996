"""Pipeline that converts raw documents into token files for a training run.

Removes toxic documents, near duplicates and documents that contain benchmark items, resamples the
rest to match the source weights, and tokenizes the result. Each stage reads the previous stage's
full output from Parquet in the shared checkpoint directory, so losing an executor never forces an
earlier stage to be recomputed.

Every stage treats null text as empty, processes long texts without truncation, accepts null and
duplicate ids, and returns no rows for empty input. All stages except the last preserve the input
columns, whatever the schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.llm import decontamination, near_duplicates, queries, toxicity
from creasebook.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5, using a model fit on ``sf_dir``'s labelled docs."""
    model = queries.fit_toxicity_model(
        queries.read_table(spark, sf_dir, "documents"), sf_dir
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles, keeping the lowest id."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least 80% of the 5-word shingles of any benchmark item."""
    contamination_df = decontamination.find_contamination(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, contamination_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights; a row appears up to three times and keeps its original id."""
    mixed_df = queries.plan_cycled_mix(docs).apply_to(docs)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return an index of each row's location in them."""
    return queries.export_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the token file index."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
