"""Evaluate text quality rules into a failure bitmask, using only built-in Spark expressions.

The texts are scanned once: every rule is evaluated and its result is stored as one bit alongside
the metrics. Policies and ablations are bitwise operations on that metrics table, so evaluating a
different policy never rescans the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creasebook.llm import rows
from creasebook.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    bind_once,
    index_array,
    words,
)
from creasebook.sources.scratch import new_scratch_path

# Failure condition per rule. Append only: a rule's position is its bit index in stored bitmasks.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "mostly_duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_words": "n_words > 100000",
}
RULE_BITMASKS = {rule: 1 << bit_index for bit_index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failure_mask: Column) -> Column:
        def count_failures(rules: tuple[str, ...]) -> Column:
            return F.bit_count(
                failure_mask.bitwiseAND(sum(RULE_BITMASKS[rule] for rule in set(rules)))
            )

        return (count_failures(self.fatal) == 0) & (
            count_failures(self.minor) <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("few_words", "repeated_words"))
STANDARD_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbols", "few_letters", "mostly_duplicate_lines"),
    minor=(
        "short_words",
        "long_words",
        "bullet_lines",
        "ellipsis_lines",
        "duplicate_lines",
    ),
)
STRICT_POLICY = QualityPolicy(3, fatal=tuple(RULES))


def write_quality_metrics(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write ``doc_id``, the metrics and the ``failed`` bitmask to a new directory and read it back.

    Words are delimited by ASCII whitespace, and only lines that contain a word are counted.
    ``n_dup_lines`` counts lines identical to an earlier line, and ``n_repeat_words`` counts words
    covered by a word trigram that occurs more than once in the text.

    Null or empty texts get 0 for every metric and fail ``few_words``; long texts are measured in
    full. Duplicate rows and rows with a null id each produce an output row. Empty input produces an
    empty table, and other columns are ignored.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics_struct = bind_once(
        words(text),
        lambda w: bind_once(lines, lambda ls: _compute_text_metrics(text, w, ls)),
    )
    doc_metrics = rows.texts(docs).select("doc_id", F.inline(F.array(metrics_struct)))
    failure_bits = (
        F.when(F.expr(RULES[rule]), bit).otherwise(0)
        for rule, bit in RULE_BITMASKS.items()
    )
    metrics = doc_metrics.withColumn(
        "failed", reduce(lambda a, b: a.bitwiseOR(b), failure_bits).cast("long")
    )

    output_dir = output_dir or new_scratch_path(docs.sparkSession, "quality-ledger")
    metrics.write.parquet(output_dir)
    return docs.sparkSession.read.schema(metrics.schema).parquet(output_dir)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``failed_rules`` (rule names), ``policy_version`` and the ``kept`` flag to the metrics."""
    return metrics.withColumns(
        {
            "failed_rules": _failed_rule_names(F.col("failed")),
            "policy_version": F.lit(policy.version),
            "kept": policy.keeps(F.col("failed")),
        }
    )


def ablate_rules(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Measure the effect of removing each rule from ``policy``.

    Returns one row per ``rule`` that fails at least once, with the number of failing documents
    (``n_failed``), the additional documents and words kept without the rule (``n_regained``,
    ``words_regained``), and the other rules that fail together with it always (``always_with``) or
    at least once (``ever_with``).
    """
    aggregates = F.count("*").alias("n"), F.sum("n_words").alias("words")
    totals_by_mask = metrics.groupBy("failed").agg(*aggregates)
    rule_bits = F.map_from_arrays(
        F.lit(list(RULE_BITMASKS)), F.lit(list(RULE_BITMASKS.values()))
    )
    failures = totals_by_mask.select(
        "*", F.explode(rule_bits).alias("rule", "bit")
    ).filter(F.col("failed").bitwiseAND(F.col("bit")) != 0)
    other_failures = F.col("failed").bitwiseXOR(F.col("bit"))
    is_recovered = (policy.keeps(other_failures) & ~policy.keeps(F.col("failed"))).cast(
        "long"
    )
    return failures.groupBy("rule").agg(
        F.sum("n").alias("n_failed"),
        F.sum(is_recovered * F.col("n")).alias("n_regained"),
        F.sum(is_recovered * F.col("words")).alias("words_regained"),
        _failed_rule_names(F.bit_and(other_failures)).alias("always_with"),
        _failed_rule_names(F.bit_or(other_failures)).alias("ever_with"),
    )


def _failed_rule_names(failure_mask: Column) -> Column:
    names = (
        F.when(failure_mask.bitwiseAND(bit) != 0, rule)
        for rule, bit in RULE_BITMASKS.items()
    )
    return F.concat_ws(",", *names)


def _compute_text_metrics(text: Column, tokens: Column, lines: Column) -> Column:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    joined_tokens = F.array_join(tokens, "")
    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(joined_tokens),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_letters": F.length(F.regexp_replace(joined_tokens, r"[^\p{L}\p{M}]+", "")),
        "n_lines": F.size(lines),
        "n_bullet_lines": count_matching_lines(rf"\A{WHITESPACE_PATTERN}*+[-*•]"),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as packed integers, with a hash in the high bits and the position in
    the low bits. Only those that share a hash are then sorted by text, to rule out hash collisions.
    """

    def trigram_at(start: Column) -> list[Column]:
        return [tokens[start], tokens[start + 1], tokens[start + 2]]

    def decode_trigram(code: Column) -> Column:
        start = code.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *trigram_at(start)).alias("words"), start.alias("start")
        )

    trigram_codes = F.transform(
        index_array(F.size(tokens) - 2),
        lambda start: F.shiftleft(F.xxhash64(*trigram_at(start)), 31).bitwiseOR(start),
    )
    candidates = _filter_duplicate_keys(
        trigram_codes, lambda code: F.shiftright(code, 31)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, decode_trigram), lambda trigram: trigram["words"]
    )
    covered_positions = F.transform(
        repeated, lambda trigram: F.sequence(trigram["start"], trigram["start"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` is not unique. The key must be a prefix of the sort key."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i + 1)))
            | (key(entry) == key(F.get(sorted_entries, i - 1))),
        )

    return bind_once(F.sort_array(entries), filter_adjacent_duplicates)
