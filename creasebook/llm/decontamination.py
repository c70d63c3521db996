"""Benchmark contamination detection by MinHash containment, using only built-in expressions.

Benchmark items are bucketed by size in powers of two. Each item is sketched by its smallest shingle
hashes, and a bucket's sketch length exceeds the number of shingles that a match may be missing from
its largest item. A document containing an item must therefore hit the sketch a known minimum number
of times, so there are no false negatives, regardless of item or document length. A document emits
only hashes within the maximum sketch hash of a bucket whose items it is large enough to contain.
The few candidates with enough hits are then verified by exact shingle comparison.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.llm import rows
from creasebook.llm.columns import ceil_div, bind_once, coalesce_to_empty, index_array
from creasebook.operators.joins import join_lookup
from creasebook.sources.scratch import materialize

# Hits required even for a bucket's largest item, so one boilerplate phrase is not enough.
_MIN_SKETCH_HITS = 2


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Find documents containing at least ``percent`` of a benchmark item's distinct shingles.

    Returns the document key (``doc_id``, ``text_hash``), ``item_id`` and ``containment`` from 0
    to 1. Words are lowercased runs of letters and digits, so matching ignores case, punctuation
    and spacing.

    Texts that are null, empty or shorter than one shingle have no shingles, so such items never
    match. Long texts are not truncated. Duplicate rows in either input are reported once, and null
    ids are treated like any other id. An empty input gives an empty result. Only ``doc_id``,
    ``item_id`` and ``text`` are read.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("the percentage must be 1 to 100, and a shingle needs a word")
    items = benchmark.select("item_id", coalesce_to_empty("text").alias("text"))
    items = items.withColumn("item", F.unhex(F.md5("text")))
    shingle_expr = F.explode(
        _shingles(shingle_words, lambda words: F.concat_ws(" ", *words))
    )
    shingles = materialize(
        _rank_shingles(items, shingle_expr, percent), "benchmark-shingles"
    )
    texts = rows.select_keyed_texts(docs)
    sketches = shingles.filter("rank <= sketch_length")
    candidates = materialize(
        _find_candidates(texts, sketches, shingle_words), "leak-candidates"
    )

    candidate_shingles = rows.prefilter_by_keys(
        texts, candidates, rows.DOC_KEY_COLUMNS
    ).select(*rows.DOC_KEY_COLUMNS, shingle_expr.alias("shingle"))
    doc_shingles = rows.prefilter_by_keys(candidate_shingles, shingles, ["shingle"])
    item_shingles = candidates.join(shingles.select("item", "size", "shingle"), "item")
    matches = (
        join_lookup(
            item_shingles, doc_shingles, [*rows.DOC_KEY_COLUMNS, "shingle"], "left_semi"
        )
        .groupBy(*rows.DOC_KEY_COLUMNS, "item", "size")
        .count()
        .filter(100 * F.col("count") >= percent * F.col("size"))
    )
    matches_with_ids = matches.join(items.select("item", "item_id").distinct(), "item")
    containment = (F.col("count") / F.col("size")).alias("containment")
    return materialize(
        matches_with_ids.select(*rows.DOC_KEY_COLUMNS, "item_id", containment), "leaks"
    )


def build_contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and max ``containment`` per input row."""
    leak_stats = leaks.groupBy(*rows.DOC_KEY_COLUMNS).agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    report = join_lookup(
        docs.select(*rows.key()), leak_stats, rows.DOC_KEY_COLUMNS
    ).fillna(0, ["n_items", "containment"])
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return report.select("doc_id", contaminated, "n_items", "containment")


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop contaminated rows, keeping all columns. Rows that only share a leak's id are kept."""
    contaminated_keys = leaks.select(*rows.DOC_KEY_COLUMNS)
    return join_lookup(
        rows.pack_rows(docs), contaminated_keys, rows.DOC_KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _shingles(length: int, encode: Callable[[list[Column]], Column]) -> Column:
    """Apply ``encode`` to every window of ``length`` consecutive words in the ``text`` column."""

    def build_shingles(words: Column) -> Column:
        starts = index_array(F.size(words) - length + 1)
        return F.transform(
            starts, lambda start: encode([words[start + i] for i in range(length)])
        )

    return bind_once(
        F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), ""),
        build_shingles,
    )


def _rank_shingles(items: DataFrame, shingle_expr: Column, percent: int) -> DataFrame:
    """Rank each distinct item's distinct shingles for sketching and add its bucket's thresholds.

    Shingles shared by several items rank last. This keeps boilerplate phrases out of the sketches,
    where they would pair every item that contains them with every document that does.
    """
    shingles = items.select("item", shingle_expr.alias("shingle")).distinct()
    shingle_frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
    item_window = Window.partitionBy("item")

    def min_overlap(size: Column) -> Column:
        return ceil_div(size * percent, 100)

    size = F.count("*").over(item_window)
    bucket_min = F.pow(2, F.length(F.bin(size)) - 1).cast("long")
    bucket_max = 2 * bucket_min - 1
    sketch_length = F.least(
        bucket_max - min_overlap(bucket_max) + _MIN_SKETCH_HITS, size
    )
    return (
        join_lookup(shingles, shingle_frequencies, ["shingle"])
        .withColumn("hash", F.xxhash64(F.split("shingle", " ")))
        .select(
            *("item", "shingle", "hash"),
            size.alias("size"),
            F.row_number()
            .over(item_window.orderBy("holders", "hash", "shingle"))
            .alias("rank"),
            sketch_length.alias("sketch_length"),
            (sketch_length - (size - min_overlap(size))).alias("hits_needed"),
            min_overlap(bucket_min).alias("smallest_host"),
        )
    )


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the document key and ``item`` of every pair with enough sketch hits."""
    # Safe to collect: at most one row per power-of-two size bucket.
    bucket_bounds = sketches.groupBy("smallest_host").agg(F.max("hash")).collect()
    can_match = F.lit(False)
    for min_doc_shingles, max_hash in bucket_bounds:
        can_match |= (F.col("n_shingles") >= min_doc_shingles) & (
            F.col("hash") <= max_hash
        )

    hashes = _shingles(shingle_words, lambda words: F.xxhash64(*words))
    postings = (
        texts.select(*rows.DOC_KEY_COLUMNS, hashes.alias("hashes"))
        .withColumn("n_shingles", F.size("hashes"))
        # explode_outer stops Spark from inferring a filter that would recompute the array.
        .select(
            *rows.DOC_KEY_COLUMNS, "n_shingles", F.explode_outer("hashes").alias("hash")
        )
        .filter(can_match)
    )
    hits = (
        rows.prefilter_by_keys(postings, sketches, ["hash"])
        .select(*rows.DOC_KEY_COLUMNS, "hash")
        .distinct()
    )
    return (
        hits.join(sketches.select("hash", "item", "hits_needed"), "hash")
        .groupBy(*rows.DOC_KEY_COLUMNS, "item", "hits_needed")
        .count()
        .filter("count >= hits_needed")
        .select(*rows.DOC_KEY_COLUMNS, "item")
    )
