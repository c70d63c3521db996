"""Predefined corpus jobs. Each applies one operator to full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url), each as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.llm import (
    decontamination,
    licences,
    mixing,
    quality_rules,
    token_files,
    toxicity,
    url_filter,
)
from creasebook.llm.minhash import MinHash
from creasebook.llm.near_duplicates import group_near_duplicates
from creasebook.llm.repeated_bytes import remove_repeated_bytes
from creasebook.llm.repeated_passages import remove_repeated_passages

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
# Each rule is (host, path, action).
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)
BASE_LICENCE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of document ids whose labels are held out for testing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~held_out()))


def plan_cycled_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    )


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the token files, read them back and return one row per document with a checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = token_files.write_token_files(
        docs, tokenizer_path, END_ID, output, word_by_word=True
    )
    print(f"Token files: {output_dir}")
    tokenized_docs = token_files.read_token_files(docs.sparkSession, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document when source weights cycle through 5, 2 and 1."""
    return plan_cycled_mix(read_table(spark, data_dir, "documents")).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, fit_toxicity_model(docs, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% word-bigram similarity and flag the ones to keep."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def token_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write flat token files to ``output`` and return each document's offset and length."""
    return export_tokens(read_table(spark, data_dir, "documents"), output)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the number of items and their coverage."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(docs, matches)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word passage that occurs more than once and report per-document counts."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "action")
    )
    index = url_filter.build_index(rules)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), index)


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report per-document counts."""
    cleaned = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, restriction score and positions of the base phrases."""
    scanned = licences.scan_licences(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_LICENCE_PHRASES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write quality metrics to ``output`` and return them with the standard policy's results."""
    metrics = quality_rules.write_quality_metrics(
        read_table(spark, data_dir, "documents"), output
    )
    return quality_rules.apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE_POLICY.keeps(F.col("failed"))).alias("base_failed"),
        *("kept", "failed_rules", "policy_version"),
    )
