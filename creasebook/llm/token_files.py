"""Read and write token ids as flat binary files that a training job can memory-map.

A dataset is a folder of parts, each consisting of three headerless little-endian files:

* ``<name>.tokens``: the concatenated token ids of its documents, as unsigned 16-bit integers, or
  32-bit if the vocabulary requires it;
* ``<name>.offsets``: the start offset of each document in that file and the end offset of the last
  one, measured in tokens, as unsigned 64-bit integers;
* ``<name>.docs``: the document ids as signed 64-bit integers. Documents with a null id come last
  and have no entry.

The Parquet table ``manifest`` lists each part with its ``base``, the number of tokens in all
preceding parts. Each task attempt writes to unique file names and only Spark's committed output is
added to the manifest, so partial files left by a lost executor are never read.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creasebook.llm import flat_files, rows
from creasebook.llm.arrays import chunk_ranges, counts_to_offsets, split_batches
from creasebook.llm.word_memo import WordCache
from creasebook.operators.ranking import with_running_sums
from creasebook.sources.files import Location
from creasebook.sources.scratch import materialize, new_scratch_path

_PART_SCHEMA = (
    "task long, number long, name string, dtype string, n_documents long, n_tokens long"
)
_BATCH_BYTES = 2 << 20


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    folder: str | None = None,
    word_by_word: bool = False,
    tokens_per_file: int = 1 << 28,
) -> str:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Returns ``folder``, which must be accessible to all executors and must not already contain a
    dataset. Set ``word_by_word`` if the tokenizer discards whitespace and never uses context across
    it: each distinct word is then encoded once, which gives the same ids several times faster.

    Null or empty text is written as just ``end_id``, and long text is never truncated or split
    across files. Rows with a null id come last. Rows with duplicate ids are all written, ordered by
    text hash. Empty input produces an empty manifest, and other columns are ignored.
    """
    spark = docs.sparkSession
    folder = str(Location(spark, folder or new_scratch_path(spark, "tokens")))
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds a dataset")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    dtype = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
    # Broadcast the tokenizer: its size is fixed, and executors then need no access to its file.
    vocabulary = spark.sparkContext.broadcast(tokenizer.to_str())
    writer = _PartWriter(
        folder, vocabulary, end_id, dtype, word_by_word, tokens_per_file
    )

    rows.configure_arrow_batch_size(spark)
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.col("text_hash")]
    sorted_docs = (
        rows.select_keyed_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    parts = materialize(
        sorted_docs.mapInArrow(writer.write, _PART_SCHEMA), "token-parts"
    )
    with_offsets = with_running_sums(
        parts, [], ["task", "number"], {"end": F.col("n_tokens")}
    )
    base = (F.col("end") - F.col("n_tokens")).alias("base")
    manifest = with_offsets.select("name", "dtype", "n_documents", "n_tokens", base)
    manifest.write.parquet(f"{folder}/manifest")
    return folder


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of tokens in all preceding documents. ``ids`` is a binary column of
    little-endian unsigned 32-bit integers, regardless of the width stored on disk.
    """
    folder = str(Location(spark, folder))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = spark.read.parquet(f"{folder}/manifest").repartition(n_partitions, "base")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return parts.mapInArrow(partial(_read_parts, folder), schema)


def map_part(
    folder: str, name: str, dtype: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Memory-map the tokens, offsets and document ids of one part. Does not require Spark."""
    dtypes = {"tokens": dtype, "offsets": "<u8", "docs": "<i8"}
    return tuple(
        flat_files.memory_map(f"{folder}/{name}.{ext}", dtypes[ext]) for ext in dtypes
    )


class _Encoder:
    """Encodes texts as a flat array of token ids plus the start offset of each text."""

    def __init__(self, vocabulary: str, dtype: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.dtype = np.dtype(dtype)
        self.memo = WordCache(self._packed)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for start in range(0, len(texts), 4096):
            batch = texts[start : start + 4096].to_pylist()
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                counts.append(len(encoding))
        return np.array(ids, dtype=self.dtype), counts_to_offsets(counts)

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        encoded = self.memo(words.dictionary).take(words.indices)
        word_offsets = (
            counts_to_offsets(pc.binary_length(encoded).to_numpy())
            // self.dtype.itemsize
        )
        ids = np.frombuffer(encoded.buffers()[2], self.dtype, count=word_offsets[-1])
        return ids, word_offsets[word_lists.offsets.to_numpy()]

    def _packed(self, words: pa.Array) -> pa.Array:
        """Encode each word and pack its token ids into a single binary value."""
        ids, offsets = self.whole(words)
        buffers = [None, pa.py_buffer(offsets * self.dtype.itemsize), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


@lru_cache(maxsize=1)
def _get_worker_encoder(vocabulary: str, dtype: str) -> _Encoder:
    """Return the cached encoder for this Python worker, so that its tasks share one word cache."""
    # Spark gives each task one core, so the tokenizer's own threads would only cause contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(vocabulary, dtype)


@dataclass(frozen=True)
class _EncodedBatch:
    file_number: int
    doc_ids: np.ndarray
    ids: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _PartWriter:
    folder: str
    vocabulary: Broadcast
    end_id: int
    dtype: str
    word_by_word: bool
    tokens_per_file: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_number, encoded in groupby(
            self._encode(batches), lambda batch: batch.file_number
        ):
            name = f"{partition_id:06}-{file_number:04}-{uuid.uuid4().hex}"
            part = {
                "task": partition_id,
                "number": file_number,
                "name": name,
                "dtype": self.dtype,
            }
            yield pa.RecordBatch.from_pylist([part | self._write_part(name, encoded)])

    def _encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedBatch]:
        encoder = _get_worker_encoder(self.vocabulary.value, self.dtype)
        encode = encoder.word_by_word if self.word_by_word else encoder.whole
        n_written = 0
        for batch in split_batches(batches, min(_BATCH_BYTES, self.tokens_per_file)):
            ids, offsets = encode(batch["text"])
            ends = offsets[1:] + np.arange(1, len(offsets))
            doc_ids = batch["doc_id"].drop_null().to_numpy()
            terminated_ids = np.insert(ids, offsets[1:], self.end_id)
            yield _EncodedBatch(
                n_written // self.tokens_per_file, doc_ids, terminated_ids, ends
            )
            n_written += len(terminated_ids)

    def _write_part(
        self, name: str, encoded_batches: Iterable[_EncodedBatch]
    ) -> dict[str, int]:
        n_documents = n_tokens = 0
        with (
            flat_files.create(f"{self.folder}/{name}.tokens") as tokens_file,
            flat_files.create(f"{self.folder}/{name}.offsets") as offsets_file,
            flat_files.create(f"{self.folder}/{name}.docs") as doc_ids_file,
        ):
            offsets_file.write(np.zeros(1, dtype="<u8"))
            for batch in encoded_batches:
                tokens_file.write(batch.ids)
                offsets_file.write((n_tokens + batch.ends).astype("<u8"))
                doc_ids_file.write(batch.doc_ids.astype("<i8"))
                n_documents += len(batch.ends)
                n_tokens += len(batch.ids)
        return {"n_documents": n_documents, "n_tokens": n_tokens}


def _read_parts(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in batch.to_pylist()):
        tokens, offsets, doc_ids = map_part(folder, part["name"], part["dtype"])
        offsets = offsets.astype(np.int64)
        counts = np.diff(offsets)
        null_ids = pa.nulls(len(counts) - len(doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([pa.array(doc_ids), null_ids])
        for first, end in chunk_ranges(counts, _BATCH_BYTES):
            bounds = zip(offsets[first:end], offsets[first + 1 : end + 1])
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[first:end],
                    "start": part["base"] + offsets[first:end],
                    "n_tokens": counts[first:end],
                    "ids": [
                        tokens[start:stop].astype("<u4").tobytes()
                        for start, stop in bounds
                    ],
                }
            )
