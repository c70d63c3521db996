"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks.

Each source's documents are concatenated in seeded order, once per allowed epoch, and the resulting
word stream is split into fixed-size blocks. The mix has one output slot (``seat``) per block. Slots
go to the highest quotients ``target / (2 * slots already assigned + 1)``, and consecutive slots
form shards. Every prefix of the slots stays proportional, so each shard gets integer quotas close
to the weights. Each source's slots are then filled with a seeded sample of its blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creasebook.llm import rows
from creasebook.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    ceil_div,
    floor_div,
    coalesce_to_empty,
    index_array,
    words,
)
from creasebook.operators.joins import join_lookup
from creasebook.operators.ranking import with_row_number, with_running_sums
from creasebook.sources.scratch import materialize

# A prime larger than any block count, so multiplying by it modulo that count is a permutation.
_PRIME = 2**61 - 1
_SEATS_PER_ROW = 4096


@dataclass(frozen=True)
class MixPlan:
    """The DataFrames that describe a planned source mix.

    * ``sources``: ``source``, ``source_size``, ``target`` and ``capacity`` (in blocks);
    * ``documents``: the document key, ``entry`` (a unique row id), ``source``, ``size`` and
      ``tape_start`` (the word offset in the source's stream);
    * ``blocks``: ``seat`` (the zero-based output slot), ``shard``, ``source`` and ``block`` (the
      block index in the source's stream).
    """

    sources: DataFrame
    documents: DataFrame
    blocks: DataFrame
    block_words: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def pieces(self) -> DataFrame:
        """Return the document word ranges ``[first_word, end_word)`` that fill each slot."""
        block_size = self.block_words
        start = F.col("start")
        end_offsets = self.blocks.groupBy("source").agg(
            ((F.max("block") + 1) * block_size).alias("reach")
        )
        source_extents = join_lookup(
            end_offsets, self.sources.select("source", "source_size"), ["source"]
        )
        epochs = index_array(
            ceil_div(F.col("reach") - F.col("tape_start"), F.col("source_size"))
        )
        spanned_blocks = F.sequence(
            floor_div(start, block_size),
            floor_div(start + F.col("size") - 1, block_size),
        )
        doc_blocks = (
            join_lookup(
                self.documents.filter("size > 0"), source_extents, ["source"], "inner"
            )
            .withColumn("epoch", F.explode(epochs))
            .withColumn(
                "start", F.col("epoch") * F.col("source_size") + F.col("tape_start")
            )
            .withColumn("block", F.explode(spanned_blocks))
        )
        offset_in_doc = F.col("block") * block_size - start
        return join_lookup(
            doc_blocks, self.blocks, ["source", "block"], "inner"
        ).select(
            *(
                "shard",
                "seat",
                "source",
                *rows.DOC_KEY_COLUMNS,
                "entry",
                "size",
                "epoch",
            ),
            F.greatest(offset_in_doc, F.lit(0)).alias("first_word"),
            F.least(offset_in_doc + block_size, "size").alias("end_word"),
        )

    def usage(self) -> DataFrame:
        """Return the number of words sampled (``taken``) from each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        """
        length = F.col("end_word") - F.col("first_word")
        sampled_words = self.pieces().groupBy("entry").agg(F.sum(length).alias("taken"))
        doc_usage = self.documents.join(sampled_words, "entry", "left").fillna(
            0, ["taken"]
        )
        enriched = join_lookup(doc_usage, self.sources, ["source"])
        return enriched.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply_to(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as many times as the mix samples it.

        ``docs`` must be the input the mix was planned for. The few documents at the boundaries of
        a source's selected blocks are truncated to the sampled words. Rows with the same id, source
        and text are all represented by one of them.
        """
        packed_rows = rows.pack_rows(docs).withColumn(
            "source", F.col("row.source").cast("string")
        )
        sampled = rows.fetch_packed_rows(
            self._stretches(), packed_rows, [*rows.DOC_KEY_COLUMNS, "source"]
        )
        text = F.col("row.text")
        word_count = F.col("end_word") - F.col("first_word")
        spaced_words = F.regexp_extract_all(
            text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        word_slice = F.slice(
            spaced_words, (F.col("first_word") + 1).cast("int"), word_count.cast("int")
        )
        sampled_text = F.when(word_count == F.col("size"), text).otherwise(
            F.array_join(word_slice, "")
        )
        return sampled.select(
            F.col("row").withField("text", sampled_text).alias("row")
        ).select("row.*")

    def _stretches(self) -> DataFrame:
        """Merge contiguous word ranges within each document and epoch."""
        length = F.col("end_word") - F.col("first_word")
        running_length = F.sum(length).over(
            Window.partitionBy("entry", "epoch").orderBy("first_word")
        )
        return (
            self.pieces()
            .withColumn("skipped", F.col("end_word") - running_length)
            .groupBy(
                *rows.DOC_KEY_COLUMNS, "source", "size", "entry", "epoch", "skipped"
            )
            .agg(
                F.min("first_word").alias("first_word"),
                F.max("end_word").alias("end_word"),
            )
        )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(F.col("source").cast("string").alias("source")).distinct()
    ranked = with_row_number(sources, [], [F.asc_nulls_last("source")], "place")
    weight = F.lit([float(value) for value in weight_cycle])[
        (F.col("place") - 1) % len(weight_cycle)
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 128,
    blocks_per_shard: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus word count, split by per-source ``weights``.

    ``weights`` has the columns ``source`` and ``weight``. Each source's target is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the other sources by weight.
    No word is sampled more than ``max_epochs`` times, and each epoch is exhausted before the next
    begins. Tied quotients go to the source that sorts first, so the plan is deterministic.

    Words are delimited by ASCII whitespace. Null or empty texts have size 0 and are never sampled;
    long texts span multiple blocks. A null source is treated like any other. Sources without a
    positive weight get a target of 0, and multiple weights for a source are summed. Duplicate rows
    and rows with a null id each count. Empty input produces an empty mix, and columns other than
    ``doc_id``, ``text`` and ``source`` are ignored.
    """
    if min(max_epochs, block_words, blocks_per_shard) < 1 or fraction < 0:
        raise ValueError(
            "epochs, block and shard sizes must be positive, the share not negative"
        )
    doc_sizes = materialize(
        docs.select(
            *rows.key(),
            F.monotonically_increasing_id().alias("entry"),
            F.col("source").cast("string").alias("source"),
            F.size(words(coalesce_to_empty("text"))).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    sort_keys = [
        F.xxhash64(F.lit(seed), *rows.DOC_KEY_COLUMNS),
        *rows.DOC_KEY_COLUMNS,
        "entry",
    ]
    cumulative_sizes = with_running_sums(
        doc_sizes, ["source"], sort_keys, {"tape_start": F.col("size")}
    )
    documents = cumulative_sizes.withColumn(
        "tape_start", F.col("tape_start") - F.col("size")
    )

    capacity = floor_div(F.col("source_size") * max_epochs, block_words)
    targets = _compute_source_targets(
        doc_sizes, weights, fraction, max_epochs
    ).withColumn("capacity", capacity)
    sources = materialize(targets, "mix-sources")
    slots = materialize(_apportion_blocks(sources, block_words), "mix-seats")
    blocks = _select_blocks(slots, sources, block_words, seed).select(
        "seat",
        floor_div(F.col("seat"), blocks_per_shard).alias("shard"),
        "source",
        "block",
    )
    return MixPlan(
        sources,
        materialize(documents, "mix-tapes"),
        materialize(blocks, "mix-blocks"),
        block_words,
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count, ``min(cap, level * weight)``, by water-filling.

    Sources saturate in order of ``cap / weight``. Each source yields a candidate level by assuming
    that all earlier sources are saturated. A wrong assumption underestimates the level, so the
    maximum candidate is the correct one.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    weighted = join_lookup(source_sizes, source_weights, ["source"]).withColumn(
        "weight", F.greatest(weight, F.lit(0.0))
    )
    weighted = materialize(weighted, "mix-weights")
    total_words, total_weight = weighted.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()

    sum_columns = {"limit_so_far": cap, "weight_so_far": weight}
    cumulative = with_running_sums(
        weighted.filter(weight > 0), [], [cap / weight, "source"], sum_columns
    )
    remaining_words = fraction * (total_words or 0) - (F.col("limit_so_far") - cap)
    remaining_weight = F.greatest(
        (total_weight or 0.0) - F.col("weight_so_far") + weight, weight
    )
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return weighted.select(
        "source", "source_size", F.least(cap, level * weight).alias("target")
    )


def _apportion_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each output slot to a source, highest quotient first.

    Returns ``seat``, ``source`` and ``claim``, the number of earlier slots assigned to that source.
    """
    n_slots = round((sources.agg(F.sum("target")).first()[0] or 0) / block_words)
    first_index = F.col("batch") * _SEATS_PER_ROW
    last_index = F.least(first_index + _SEATS_PER_ROW, "capacity") - 1
    quotients = (
        sources.filter("target > 0")
        .withColumn(
            "batch", F.explode(index_array(ceil_div(F.col("capacity"), _SEATS_PER_ROW)))
        )
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "source", "batch"
        )
        .withColumn("claim", F.explode(F.sequence(first_index, last_index)))
        .select(
            "source",
            "claim",
            (F.col("target") / (2 * F.col("claim") + 1)).alias("quotient"),
        )
    )
    sort_keys = [F.desc("quotient"), F.asc_nulls_last("source"), "claim"]
    allocated = with_row_number(quotients, [], sort_keys, "rank").filter(
        F.col("rank") <= n_slots
    )
    return allocated.select((F.col("rank") - 1).alias("seat"), "source", "claim")


def _select_blocks(
    slots: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each slot a ``block`` from the epoch that its ``claim`` index falls in.

    A partial epoch uses a contiguous range of blocks from a seeded offset, which minimizes the
    number of truncated documents. The selected blocks are assigned to slots in permuted order.
    """
    quotas = join_lookup(
        slots.groupBy("source").agg(F.count("*").alias("quota")), sources, ["source"]
    )
    source_slot = F.col("claim")
    source_size = F.col("source_size")
    epoch = floor_div(source_slot * block_words, source_size)
    first_block = ceil_div(epoch * source_size, block_words)
    n_available = (
        F.least(ceil_div((epoch + 1) * source_size, block_words), "capacity")
        - first_block
    )
    n_needed = F.least(n_available, F.col("quota") - first_block)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source", epoch), n_available)
    block = (
        first_block
        + (offset + _permute_index(source_slot - first_block, n_needed)) % n_available
    )
    return join_lookup(slots, quotas, ["source"]).withColumn("block", block)


def _permute_index(index: Column, count: Column) -> Column:
    return (index.cast("decimal(18, 0)") * (F.lit(_PRIME) % count) % count).cast("long")
