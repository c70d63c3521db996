"""Remove repeated passages using the compacted De Bruijn graph of the corpus.

Every window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1, so a document is a walk. A node is a junction if walks enter or leave it in more than one
way, or end in it. The graph does not branch between junctions: all edges of such a path occur
together, so the path is repeated if and only if its edges are (Minkin et al., "TwoPaCo", 2017).

1. Find candidate junctions, which can only be where a seed (minimizer) occurs in multiple contexts.
2. Group the candidate nodes. Those with more than one context are the junctions.
3. Join each junction visit to the next visit of the same walk to compact the path between them.
4. Read each path at its source offsets, and mark it as repeated if its words occur more than once.

Shards pre-aggregate, so every grouping receives at most one row per key from each shard.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creasebook.llm.arrays import (
    Words,
    combine_hashes,
    is_in,
    concat_ranges,
    run_start_mask,
    mix64,
    hash_windows,
)
from creasebook.llm.shards import (
    SHARD_BYTES,
    SPANS_TYPE,
    Removal,
    SeedRuns,
    Shard,
    Shards,
)

# Sentinel context hash for a key that is already known to occur in different contexts.
_MIXED_CONTEXT = 0

_OCCURRENCE_SCHEMA = pa.schema(
    {"key": pa.int64(), "around": pa.int64(), "shard": pa.int32(), "place": pa.int32()}
)
_VISIT_SCHEMA = pa.schema({"shard": pa.int32(), "place": pa.int32()})
# A null digest marks a path that is already known to be repeated.
_PATH_SCHEMA = pa.schema(
    {"digest": pa.binary(), "shard": pa.int32(), "start": pa.int64(), "end": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": SPANS_TYPE,
        "kept_text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    seed_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the input.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (zero-based word offsets, end exclusive) and ``kept_text``, the remaining words joined by single
    spaces. Words are split on ASCII whitespace and compared exactly. All occurrences are removed,
    including repeats within one document. ``seed_words`` and ``shard_bytes`` affect performance
    but not the result.

    Null text is treated as empty, and long text is never truncated. Each row is a document, so the
    passages of duplicate rows count as repeated, and rows with null or duplicate ids are not
    merged. Empty input produces empty output, and other columns are ignored.
    """
    if window < 2 or seed_words < 1:
        raise ValueError("a window needs two words, and a seed one")
    graph = _DeBruijnGraph(window - 1, min(seed_words, window - 1))
    shards = Shards.of(docs, shard_bytes)
    branching_seeds = _find_branching_occurrences(
        shards.apply(graph.seed_sightings, _OCCURRENCE_SCHEMA)
    )
    junctions = _find_branching_occurrences(
        shards.join(branching_seeds, graph.node_sightings, _OCCURRENCE_SCHEMA)
    )
    visits = shards.join(junctions, graph.visits, _VISIT_SCHEMA)
    paths = shards.join(_compact_paths(visits), graph.read_paths, _PATH_SCHEMA)
    # Salt null digests with the path's position to avoid a skewed partition.
    known_repeat = F.col("digest").isNull()
    by_digest = Window.partitionBy(
        "digest", F.when(known_repeat, F.col("shard") + F.col("start"))
    )
    flagged = paths.withColumn(
        "repeated", known_repeat | (F.count("*").over(by_digest) > 1)
    )
    repeated = flagged.filter("repeated").select("shard", "start", "end")
    return shards.finish(repeated, _remove_spans, _RESULT_SCHEMA)


def _find_branching_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return ``shard`` and ``place`` for every occurrence of a key with more than one context."""
    by_key = Window.partitionBy("key")
    min_context = F.min("around").over(by_key)
    max_context = F.max("around").over(by_key)
    branching = occurrences.withColumn(
        "varied", (min_context != max_context) | (min_context == _MIXED_CONTEXT)
    ).filter("varied")
    return branching.select("shard", "place")


def _compact_paths(visits: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` node of each path between consecutive junctions."""
    visit_number = F.row_number().over(Window.partitionBy("shard").orderBy("place"))
    path_starts = visits.select(
        "shard", visit_number.alias("visit"), F.col("place").alias("first")
    )
    path_ends = path_starts.withColumn("visit", F.col("visit") - 1).withColumnRenamed(
        "first", "last"
    )
    return path_starts.join(path_ends, ["shard", "visit"]).drop("visit")


@dataclass(frozen=True)
class _ShardWalks:
    """The graph walks of one shard.

    Node i starts at word i. ``around`` is its context hash: the node plus both adjacent words.
    """

    offsets: np.ndarray
    nodes: np.ndarray
    around: np.ndarray
    ends: np.ndarray
    seed_hashes: np.ndarray
    runs: SeedRuns


@dataclass(frozen=True)
class _DeBruijnGraph:
    node_words: int
    seed_words: int

    def walks(self, shard: Shard) -> _ShardWalks:
        words = Words.of(shard.texts)
        hashes, offsets = words.hashes(), words.offsets
        seed_hashes = hash_windows(hashes, self.seed_words)
        nodes = hash_windows(seed_hashes, self.node_words, self.seed_words)
        prev_hashes = np.roll(hashes, 1)[: len(nodes)]
        next_hashes = np.roll(hashes, -self.node_words)[: len(nodes)]
        has_nodes = np.diff(offsets) >= self.node_words
        first = offsets[:-1][has_nodes]
        last = offsets[1:][has_nodes] - self.node_words
        prev_hashes[first], next_hashes[last] = 0, 0
        contexts = mix64(
            combine_hashes(combine_hashes(prev_hashes, nodes), next_hashes)
        )
        runs = SeedRuns.of(
            lambda a, b: seed_hashes[a:b], offsets, self.node_words, self.seed_words
        )
        return _ShardWalks(
            offsets, nodes, contexts, np.union1d(first, last), seed_hashes, runs
        )

    def seed_sightings(self, shard: Shard) -> dict:
        walks = self.walks(shard)
        runs = walks.runs
        prefix_sums = np.cumsum(np.insert(walks.around, 0, 0))
        contexts = prefix_sums[runs.starts + runs.counts] - prefix_sums[runs.starts]
        # A walk that contains a seed twice may loop, and therefore branch, within a single run.
        doc_idx = np.repeat(
            np.arange(len(shard.texts), dtype=np.uint64), np.diff(walks.offsets)
        )
        doc_seeds = np.sort(walks.seed_hashes + doc_idx[: len(walks.seed_hashes)])
        contexts[
            is_in(
                runs.seeds + doc_idx[runs.starts], doc_seeds[~run_start_mask(doc_seeds)]
            )
        ] = _MIXED_CONTEXT
        return _summarise_occurrences(shard, runs.seeds, contexts, runs.starts)

    def node_sightings(self, shard: Shard, branching_seeds: pa.Table) -> dict:
        walks = self.walks(shard)
        runs = walks.runs
        run_idx = np.searchsorted(runs.starts, branching_seeds["place"].to_numpy())
        is_branching = is_in(runs.seeds, runs.seeds[run_idx])
        is_candidate = np.zeros(len(walks.nodes), dtype=bool)
        is_candidate[
            concat_ranges(runs.starts[is_branching], runs.counts[is_branching])
        ] = True
        is_candidate[walks.ends], walks.around[walks.ends] = True, _MIXED_CONTEXT
        return _summarise_occurrences(
            shard,
            walks.nodes[is_candidate],
            walks.around[is_candidate],
            np.flatnonzero(is_candidate),
        )

    def visits(self, shard: Shard, junctions: pa.Table) -> dict:
        """Return all positions of each junction in the shard, given one position per junction."""
        seed_hashes = hash_windows(Words.of(shard.texts).hashes(), self.seed_words)
        nodes = hash_windows(seed_hashes, self.node_words, self.seed_words)
        positions = np.flatnonzero(is_in(nodes, nodes[junctions["place"].to_numpy()]))
        return {"shard": np.full(len(positions), shard.number), "place": positions}

    def read_paths(self, shard: Shard, paths: pa.Table) -> dict:
        """Return one row per distinct path, with a digest of its words.

        These are followed by every occurrence of a path repeated in the shard, with a null digest.
        """
        words = Words.of(shard.texts)
        starts, ends = (
            paths["first"].to_numpy(),
            paths["last"].to_numpy() + self.node_words,
        )
        within_doc = (
            ends <= words.offsets[np.searchsorted(words.offsets, starts, side="right")]
        )
        starts, ends = starts[within_doc], ends[within_doc]
        digests = [
            hashlib.sha256(passage).digest()[:16]
            for passage in words.passages(starts, ends)
        ]
        encoded = pa.array(digests, pa.binary()).dictionary_encode()
        digest_ids = encoded.indices.to_numpy()
        _, first_idx, counts = np.unique(
            digest_ids, return_index=True, return_counts=True
        )
        repeat_idx = np.flatnonzero(counts[digest_ids] > 1)
        output_idx = np.concatenate([first_idx, repeat_idx])
        return {
            "digest": pa.concat_arrays(
                [encoded.dictionary, pa.nulls(len(repeat_idx), pa.binary())]
            ),
            "shard": np.full(len(output_idx), shard.number),
            "start": starts[output_idx],
            "end": ends[output_idx],
        }


def _summarise_occurrences(
    shard: Shard, keys: np.ndarray, contexts: np.ndarray, positions: np.ndarray
) -> dict:
    """Aggregate to one row per key, with one of its positions in the shard and its context hash.

    A key with more than one context gets ``_MIXED_CONTEXT``.
    """
    order = np.argsort(keys)
    keys, contexts = keys[order], contexts[order]
    is_new_key = run_start_mask(keys)
    key_starts = np.flatnonzero(is_new_key)
    key_contexts = contexts[key_starts]
    key_contexts[
        (np.cumsum(is_new_key) - 1)[run_start_mask(contexts) & ~is_new_key]
    ] = _MIXED_CONTEXT
    return {
        "key": keys[key_starts].view(np.int64),
        "around": key_contexts.view(np.int64),
        "shard": np.full(len(key_starts), shard.number, dtype=np.int32),
        "place": positions[order[key_starts]],
    }


def _remove_spans(shard: Shard, repeated: pa.Table) -> dict:
    words = Words.of(shard.texts)
    removal = Removal.of(words.offsets, repeated)
    kept_texts = [
        b" ".join(
            words.data[words.starts[start] : words.ends[end - 1]]
            for start, end in spans
        )
        for spans in removal.remainders()
    ]
    return {
        "doc_id": shard.doc_ids,
        "n_words": np.diff(words.offsets),
        "n_removed": removal.sizes(),
        "spans": removal.spans(),
        "kept_text": pa.array(kept_texts, pa.binary()).view(pa.string()),
    }
