"""Token ids on disk in a compact binary form.

Ids are coded by a canonical Huffman code whose lengths are limited, so that a
reader finds each symbol with one look into a table. The code is built from the
counts of all ids in the corpus. A folder holds

* ``codebook``: the code length of every id that occurs;
* ``blocks``: rows of binary data, each a run of whole documents in ascending
  order of their id, with their lengths and the bit offset of every
  ``CHECKPOINT``-th id of a document. A reader starts at any of these offsets,
  and decodes all of them side by side.

Both are Parquet files, so any store that Spark reaches can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerfold.llm.tokens import Vocabulary, broadcast_vocabulary
from ledgerfold.llm.words import id_and_text, text_chunks
from ledgerfold.sources.sinks import run_dir
from ledgerfold.sources.tables import read_table

MAX_BITS = 20
CHECKPOINT = 512
BLOCK_IDS = 1 << 20


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Best code length of each symbol with no code over ``most`` bits (package-merge)."""
    n = len(counts)
    if n > 1 << most:
        raise ValueError(f"{n} symbols need codes of more than {most} bits")
    if n < 2:
        return np.ones(n, dtype=np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    merged, is_leaf = leaves, [np.ones(n, dtype=bool)]
    for _ in range(most - 1):
        packages = merged[0 : len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        at = np.argsort(both, kind="stable")
        merged = both[at]
        is_leaf.append(at < n)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for leaf in reversed(is_leaf):
        own = int(leaf[:take].sum())
        lengths[:own] += 1
        take = 2 * (take - own)
    out = np.empty(n, dtype=np.int64)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes: shorter first, equal lengths by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        self.bits = int(lengths[-1]) if len(lengths) else 1
        share = np.int64(1) << (self.bits - lengths)
        size = int(ids.max()) + 1 if len(ids) else 0
        self.code = np.zeros(size, dtype=np.uint64)
        self.length = np.zeros(size, dtype=np.int64)
        self.code[ids] = (np.cumsum(share) - share).astype(np.uint64)
        self.length[ids] = lengths
        # One entry for each possible next ``bits`` bits; with a single id half of them stay unused.
        self.table_id = np.zeros(1 << self.bits, dtype=np.uint32)
        self.table_length = np.ones(1 << self.bits, dtype=np.int64)
        used = int(share.sum())
        self.table_id[:used] = np.repeat(ids, share)
        self.table_length[:used] = np.repeat(lengths, share)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream as big-endian 32-bit words, and the bit offset of every id."""
        length = self.length[ids]
        offset = np.cumsum(length) - length
        words = np.zeros(int(length.sum()) // 32 + 2, dtype=np.uint64)
        if len(ids):
            value = self.code[ids]
            value <<= np.uint64(64 - self.bits)
            value >>= (offset & 31).astype(np.uint64)
            # Codes are shorter than a word, so some id starts in every word up to the last one's.
            starts = np.flatnonzero(np.diff(offset >> 5, prepend=-1))
            words[: len(starts)] = np.add.reduceat(value >> np.uint64(32), starts)
            words[1 : len(starts) + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), starts)
        return words.astype(">u4").tobytes(), offset

    def decode(self, stream: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of all runs in order. Run i has ``counts[i]`` ids from bit ``starts[i]`` on."""
        words = np.frombuffer(stream, dtype=">u4").astype(np.uint64)
        pair = (words << np.uint64(32)) | np.append(words[1:], np.uint64(0))
        order = np.argsort(-counts, kind="stable")
        at, left, first = starts[order].astype(np.int64), counts[order], (np.cumsum(counts) - counts)[order]
        out = np.empty(int(counts.sum()), dtype=np.uint32)
        shift = np.uint64(64 - self.bits)
        for step in range(int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(-left, -step, side="left"))  # runs longer than step
            at, first = at[:live], first[:live]
            look = (pair[at >> 5] << (at & 31).astype(np.uint64)) >> shift
            out[first + step] = self.table_id[look]
            at = at + self.table_length[look]
        return out


def token_counts(tokenised: DataFrame, width: int) -> DataFrame:
    """How often each id occurs: one row per task and id is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            column = batch.column(0).cast(pa.large_binary())
            _, offsets, data = column.buffers()
            ends = np.frombuffer(offsets, dtype=np.int64)[column.offset :]
            found = np.bincount(np.frombuffer(data, dtype=f"<u{width}")[ends[0] // width : ends[len(column)] // width], minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], names=["id", "n"])

    return tokenised.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def tokenise(docs: DataFrame, vocabulary: Broadcast[Vocabulary], end_id: int, width: int) -> DataFrame:
    """``doc_id`` and ``ids``: little-endian unsigned integers of ``width`` bytes, closed by ``end_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = vocabulary.value.encoder, end_id.to_bytes(4, "little")
        for chunk in text_chunks(batches):
            ids = [np.frombuffer(encoder.encode(t) + end, dtype="<u4").astype(f"<u{width}").tobytes() for t in chunk.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([chunk.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.mapInArrow(encode, "doc_id long, ids binary")


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, tokenizer_dir: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Tokenise every text and write the ids to ``folder`` in ascending order of ``id_col``.

    A null or empty text is written as ``end_id`` alone; null ids come first;
    repeated rows are written each time; an empty table gives empty files.
    """
    spark = docs.sparkSession
    source = id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    vocabulary = broadcast_vocabulary(spark, tokenizer, tokenizer_dir)
    width = 2 if max(end_id, *Tokenizer.from_str(vocabulary.value.definition).get_vocab().values()) < 1 << 16 else 4
    tokenise(source, vocabulary, end_id, width).write.option("compression", "zstd").parquet(f"{folder}/unordered")
    tokenised = spark.read.parquet(f"{folder}/unordered")
    counts = token_counts(tokenised, width).toPandas()  # one row for each id of the vocabulary at most
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    lengths = code_lengths(n)
    spark.createDataFrame(
        [(int(i), int(b)) for i, b in zip(ids, lengths)], "id int, bits int"
    ).coalesce(1).write.parquet(f"{folder}/codebook")
    book = spark.sparkContext.broadcast(Codebook(ids, lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        waiting, held = [], 0

        def block() -> pa.RecordBatch:
            sizes = np.array([len(ids) // width for _, ids in waiting])
            stream, offset = book.value.encode(np.frombuffer(b"".join(ids for _, ids in waiting), dtype=f"<u{width}"))
            starts, _ = checkpoints(sizes)
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([first], pa.int64()), pa.array([int(sizes.sum())], pa.int64()),
                pa.array([[d for d, _ in waiting]], pa.list_(pa.int64())), pa.array([sizes.tolist()], pa.list_(pa.int64())),
                pa.array([offset[starts].astype("<u4").tobytes()], pa.binary()), pa.array([stream], pa.binary()),
            ], names=["shard", "first_token", "tokens", "doc_ids", "doc_tokens", "checkpoints", "bits"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting.append((doc_id, ids))
                held += len(ids) // width
                if held >= BLOCK_IDS:
                    yield block()
                    first, waiting, held = first + held, [], 0
        if waiting:
            yield block()

    (
        tokenised.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(pack, "shard int, first_token long, tokens long, doc_ids array<long>, doc_tokens array<long>, checkpoints binary, bits binary")
        .write.option("compression", "uncompressed").parquet(f"{folder}/blocks")
    )


def checkpoints(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where independent runs start among the ids of documents of these sizes, and each run's length."""
    runs = -(-sizes // CHECKPOINT)
    doc = np.repeat(np.arange(len(sizes)), runs)
    inner = (np.arange(len(doc)) - np.repeat(np.cumsum(runs) - runs, runs)) * CHECKPOINT
    return (np.cumsum(sizes) - sizes)[doc] + inner, np.minimum(sizes[doc] - inner, CHECKPOINT)


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Decode ``folder``: per document its id, the number of ids before it in the
    whole corpus, its own number of ids, their CRC-32 and, if asked for, the ids."""
    book = spark.read.parquet(f"{folder}/codebook").toPandas()
    codes = spark.sparkContext.broadcast(Codebook(book["id"].to_numpy(np.int64), book["bits"].to_numpy(np.int64)))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each file written, in the order of the corpus.
    sizes = sorted(tuple(r) for r in blocks.groupBy("shard").agg(F.sum("tokens")).collect())
    before = dict(zip([s for s, _ in sizes], np.cumsum([0, *[n for _, n in sizes]]).tolist()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["doc_tokens"])
                _, counts = checkpoints(lengths)
                ids = codes.value.decode(row["bits"], np.frombuffer(row["checkpoints"], dtype="<u4"), counts).astype("<u4").tobytes()
                ends = np.cumsum(lengths)
                own = [ids[4 * a : 4 * b] for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                columns = [
                    pa.array(row["doc_ids"], pa.int64()), pa.array(before[row["shard"]] + row["first_token"] + ends - lengths, pa.int64()),
                    pa.array(lengths, pa.int64()), pa.array([zlib.crc32(x) for x in own], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(
                    columns + ([pa.array(own, pa.binary())] if with_ids else []),
                    names=["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids,
                )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return blocks.select("shard", "first_token", "doc_ids", "doc_tokens", "checkpoints", "bits").mapInArrow(decode, schema)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the word-level BPE ids of all documents to token files and list the files' documents."""
    target = run_dir(spark, "token_files")
    write_token_files(read_table(spark, folder, "documents"), target, "word_bpe_49k.json", end_id=2)
    return read_token_files(spark, target, with_ids=False)
