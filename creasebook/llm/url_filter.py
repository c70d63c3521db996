"""URL allowlist and blocklist filtering, backed by a memory-mapped sorted array of rule digests.

Spark range-partitions and sorts the rules by their 64-bit xxhash, then writes each partition as
flat files. Tasks memory-map those files, so workers on the same machine share one copy and read
only the memory pages they probe. Classifying a crawl needs no broadcast or shuffle of either the
rules or the URLs.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creasebook.llm import flat_files
from creasebook.llm.arrays import run_start_mask, to_utf8_bytes
from creasebook.llm.columns import ascii_lower, bind_once, coalesce_to_empty
from creasebook.sources.files import Location
from creasebook.sources.scratch import new_scratch_path

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PART_SCHEMA = "first_digest long, name string"
_SHAPE_SCHEMA = "labels int, path_length int"


@dataclass(frozen=True)
class RuleIndex:
    """A persisted rule index, with ``parts`` sorted by first digest and distinct rule ``shapes``.

    A shape is a (host label count, path length) pair. Each URL needs one lookup per shape.
    """

    folder: str
    parts: tuple[tuple[int, str], ...]
    shapes: tuple[tuple[int, int], ...]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "RuleIndex":
        def read_sorted_rows(table: str, schema: str) -> tuple:
            rows = spark.read.schema(schema).parquet(f"{folder}/{table}").collect()
            return tuple(sorted(map(tuple, rows)))

        location = str(Location(spark, folder))
        return cls(
            location,
            read_sorted_rows("parts", _PART_SCHEMA),
            read_sorted_rows("shapes", _SHAPE_SCHEMA),
        )


def digest(rule: Column) -> Column:
    return F.xxhash64(rule)


def build_index(rules: DataFrame, folder: str | None = None) -> RuleIndex:
    """Index ``rules`` (``host``, ``path``, ``action``) in a new folder shared by all executors.

    A null or empty path matches every path on the host. Rules without a host are dropped, and block
    takes precedence when duplicate rules conflict. An action other than allow or block, or a path
    that does not start with a slash, raises an error.
    """
    spark = rules.sparkSession
    folder = str(Location(spark, folder or new_scratch_path(spark, "url-rules")))
    host = ascii_lower(coalesce_to_empty("host"))
    path = coalesce_to_empty("path")
    is_valid = F.col("action").isin(ALLOW, BLOCK) & path.rlike(r"\A(/|\z)")
    malformed_error = F.raise_error(F.concat(F.lit("malformed URL rule for "), host))
    parsed_rules = rules.filter(host != "").select(
        F.concat(host, path).alias("rule"),
        F.when(is_valid, F.col("action") == BLOCK)
        .otherwise(malformed_error)
        .alias("blocks"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    parsed_rules.select("labels", "path_length").distinct().write.parquet(
        f"{folder}/shapes"
    )
    (
        parsed_rules.groupBy("rule")
        .agg(F.bool_or("blocks").cast("byte").alias("blocks"))
        .withColumn("digest", digest(F.col("rule")))
        .repartitionByRange("digest")
        .sortWithinPartitions("digest")
        .mapInArrow(partial(_write_part, folder), _PART_SCHEMA)
        .write.parquet(f"{folder}/parts")
    )
    return RuleIndex.open(spark, folder)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each page.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match wins, and block beats allow on ties. If nothing matches, ``rule`` is null and the
    verdict is ``default``. The same applies to a null URL or one without ``://``, whose host and
    path are empty. Every row is classified regardless of URL length, including duplicates and rows
    with a null id. Empty input gives empty output, and columns other than ``page_id`` and ``url``
    are ignored.
    """
    url = coalesce_to_empty("url")
    parsed = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    classified = (
        parsed.withColumn("probes", _build_lookup_keys(index))
        .withColumn("digests", F.transform("probes", digest))
        .mapInArrow(
            partial(_classify_batches, index),
            "page_id long, host string, path string, rule string, blocks boolean",
        )
    )
    verdict = (
        F.when(F.col("blocks"), BLOCK).when(~F.col("blocks"), ALLOW).otherwise(default)
    )
    return classified.withColumn("verdict", verdict).drop("blocks")


def _build_lookup_keys(index: RuleIndex) -> Column:
    """Build one lookup key per shape: the only rule of that shape that could match the URL."""
    shapes = F.lit([list(shape) for shape in index.shapes]).cast("array<array<int>>")

    def build_keys(host_labels: Column) -> Column:
        candidate_shapes = F.filter(
            shapes, lambda s: (s[0] <= F.size(host_labels)) & (s[1] <= F.length("path"))
        )
        return F.transform(
            candidate_shapes,
            lambda s: F.concat(
                F.array_join(F.slice(host_labels, -s[0], s[0]), "."),
                F.left("path", s[1]),
            ),
        )

    return bind_once(F.split("host", r"\."), build_keys)


def _write_part(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one index partition as flat files and yield its first digest and name.

    Each task attempt uses a unique name, and only the successful attempt is listed in the index.
    """
    first_batch = next(batches, None)
    if first_batch is None:
        return
    part_name, bytes_written = uuid.uuid4().hex, 0
    with ExitStack() as stack:
        digests_file, offsets_file, strings_file, blocks_file = (
            stack.enter_context(flat_files.create(f"{folder}/{part_name}.{extension}"))
            for extension in ("digests", "offsets", "strings", "blocks")
        )
        offsets_file.write(np.zeros(1, dtype="<i8"))
        for batch in chain([first_batch], batches):
            rules = to_utf8_bytes(batch["rule"])
            digests_file.write(batch["digest"].to_numpy().astype("<i8"))
            offsets_file.write(
                bytes_written + np.cumsum([len(rule) for rule in rules], dtype="<i8")
            )
            blocks_file.write(batch["blocks"].to_numpy())
            bytes_written += strings_file.write(b"".join(rules))
    yield pa.record_batch(
        {"first_digest": first_batch["digest"][:1], "name": [part_name]}
    )


def _search_index_part(
    part_path: str, digests: np.ndarray, lookup_keys: pa.Array
) -> np.ndarray:
    """Return 1 for each key that matches a block rule, 0 for an allow rule and -1 for no match."""
    stored_digests = flat_files.memory_map(f"{part_path}.digests", "<i8")
    block_flags = flat_files.memory_map(f"{part_path}.blocks", "i1")
    stored_rules = pa.LargeStringArray.from_buffers(
        len(stored_digests),
        pa.py_buffer(flat_files.memory_map(f"{part_path}.offsets", "<i8")),
        pa.py_buffer(flat_files.memory_map(f"{part_path}.strings", "u1")),
    )
    actions = np.full(len(digests), -1, dtype=np.int8)
    positions = np.searchsorted(stored_digests, digests)
    ends = np.searchsorted(stored_digests, digests, side="right")
    while len(pending := np.flatnonzero(positions < ends)):
        is_match = pc.equal(
            stored_rules.take(positions[pending]),
            lookup_keys.take(pending).cast(pa.large_string()),
        )
        matched = pending[is_match.to_numpy(zero_copy_only=False)]
        actions[matched] = block_flags[positions[matched]]
        positions += 1
    return actions


def _classify_batches(
    index: RuleIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_digests = np.array(
        [first_digest for first_digest, _ in index.parts], dtype=np.int64
    )
    for batch in batches:
        lookup_keys = batch["probes"].flatten()
        digests = batch["digests"].flatten().to_numpy()
        part_ids = np.searchsorted(first_digests, digests, side="right") - 1
        actions = np.full(len(digests), -1, dtype=np.int8)
        for part_id in np.unique(part_ids[part_ids >= 0]):
            key_indices = np.flatnonzero(part_ids == part_id)
            part_path = f"{index.folder}/{index.parts[part_id][1]}"
            actions[key_indices] = _search_index_part(
                part_path, digests[key_indices], lookup_keys.take(key_indices)
            )

        row_indices = pc.list_parent_indices(batch["probes"]).to_numpy()
        hits = np.flatnonzero(actions >= 0)
        lengths = pc.utf8_length(lookup_keys).to_numpy()
        hits = hits[np.lexsort((-actions[hits], -lengths[hits], row_indices[hits]))]
        best_hits = hits[run_start_mask(row_indices[hits])]
        best_hit_by_row = np.full(len(batch), -1)
        best_hit_by_row[row_indices[best_hits]] = best_hits
        match_indices = pa.array(best_hit_by_row, mask=best_hit_by_row < 0)
        yield (
            batch.select(["page_id", "host", "path"])
            .append_column("rule", lookup_keys.take(match_indices))
            .append_column("blocks", pa.array(actions == 1).take(match_indices))
        )
