"""Pack tokenised documents into training windows of several lengths.

A document longer than the longest window is cut into full windows. What
remains is routed to a tier, the shortest window length (a power of two) that
holds it. Long tiers are packed first: the longest remainder opens a window of
its tier, the gap is filled with the longest remainders of shorter tiers that
fit, and what is left of the gap takes the front of one more document. Every
window is therefore full. When a task runs out of documents it closes with ever
shorter windows, so nothing is padded.

Each task packs the documents it reads, so no row is shuffled, and it holds a
bounded pool of remainders. Windows of one length are dealt to step groups that
each hold the same number of tokens, so that steps cost the same.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.tokens import broadcast_vocabulary
from ledgerfold.llm.words import id_and_text, text_chunks
from ledgerfold.sources.tables import read_table

FIELDS = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(), "window": pa.int32(), "step_group": pa.int64(), "ids": pa.binary(),
}
SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window int, step_group long, ids binary"


class Packer:
    """Windows of one task. ``rows`` holds finished pieces, ``pool`` the remainders
    still to place, sorted by length."""

    def __init__(self, task: int, window: int, step_tokens: int, pool_tokens: int):
        self.base, self.window, self.step_tokens, self.pool_tokens = task << 32, window, step_tokens, pool_tokens
        self.rows: list[tuple] = []
        self.pool: list[tuple] = []
        self.waiting = self.sequences = self.groups = 0
        self.open_groups: dict[int, list[int]] = {}

    def add(self, doc_id, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.window:
            self._close(self.window, [(self.window, doc_id, start, total, ids[4 * start : 4 * (start + self.window)])])
            start += self.window
        if start < total:
            self._put((total - start, len(self.pool), doc_id, start, total, ids[4 * start :]))
        if self.waiting > self.pool_tokens:
            self.pack(self.window)

    def _put(self, piece: tuple) -> None:
        insort(self.pool, piece, key=lambda p: p[0])
        self.waiting += piece[0]

    def _take(self, at: int, most: int) -> tuple:
        """Remove a remainder from the pool; beyond ``most`` tokens its rest goes back."""
        length, order, doc_id, start, total, ids = self.pool.pop(at)
        self.waiting -= length
        if length > most:
            self._put((length - most, order, doc_id, start + most, total, ids[4 * most :]))
            length, ids = most, ids[: 4 * most]
        return length, doc_id, start, total, ids

    def pack(self, keep: int = 0) -> None:
        """Fill windows until fewer than ``keep`` tokens, or none, wait."""
        while self.waiting and self.waiting >= keep:
            window = 1 << (self.pool[-1][0] - 1).bit_length()
            if window > self.waiting:
                window = 1 << (self.waiting.bit_length() - 1)
            gap, pieces = window, []
            while gap:
                fits = bisect_right(self.pool, gap, key=lambda p: p[0])
                pieces.append(self._take(max(fits - 1, 0) if pieces else len(self.pool) - 1, gap))
                gap -= pieces[-1][0]
            self._close(window, pieces)

    def _close(self, window: int, pieces: list[tuple]) -> None:
        group = self.open_groups.setdefault(window, [-1, self.step_tokens])
        if group[1] + window > self.step_tokens:
            group[:] = [self.groups, 0]
            self.groups += 1
        group[1] += window
        offset = 0
        for length, doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, self.base + self.sequences, offset, window, self.base + group[0], ids))
            offset += length
        self.sequences += 1


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, step_tokens: int = 1 << 16,
    pool_tokens: int = 1 << 20, with_ids: bool = True, tokenizer_dir: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document and window.

    ``tokenizer`` is a file of ``tokenizer_dir`` (default: TOKENIZER_DIR) and
    ``end_id`` ends every document; a null or empty text is that id alone.
    ``window``, a power of two, is the longest window. ``sequence_id`` names a
    window, ``offset`` the piece's place in it, ``step_group`` its training step
    within the task. Repeated documents are packed each time; an empty table
    gives no row. ``ids`` (left out without ``with_ids``) holds the piece's ids as
    little-endian unsigned 32-bit integers.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer, tokenizer_dir)
    names = [n for n in FIELDS if with_ids or n != "ids"]
    schema = ", ".join(c for c in SCHEMA.split(", ") if with_ids or c != "ids binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value.encoder
        packer = Packer(TaskContext.get().partitionId(), window, max(step_tokens, window), pool_tokens)
        end = end_id.to_bytes(4, "little")

        def ready() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) if packer.rows else [()] * len(FIELDS)
            packer.rows = []
            return pa.RecordBatch.from_arrays([pa.array(c, FIELDS[n]) for n, c in zip(FIELDS, columns) if n in names], names=names)

        for chunk in text_chunks(batches):
            for doc_id, text in zip(chunk.column(0).to_pylist(), chunk.column(1).to_pylist()):
                packer.add(doc_id, encoder.encode(text) + end)
            yield ready()
        packer.pack()
        yield ready()

    return id_and_text(docs, id_col, text_col).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in windows of at most 2,048 byte-level BPE tokens."""
    return pack_documents(read_table(spark, folder, "documents"), "byte_bpe_50k.json", end_id=1, with_ids=False)
