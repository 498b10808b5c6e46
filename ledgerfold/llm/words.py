"""Words of many texts at once, as 64-bit keys.

Splitting and hashing run over the UTF-8 bytes of an Arrow string column, so a
task handles millions of words a second without creating a Python object for
each. A word's key depends on its bytes alone: it is a polynomial hash taken
from one running sum over the whole column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text handled at once. Its arrays take 40 to 80 bytes for each byte of text, in every Python worker, and small ones stay in the processor's cache.
CHUNK_BYTES = 1 << 17
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
_BASE = 0x9E3779B97F4A7C1B
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]
#: Words are runs of bytes other than space and \t..\r.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit keys (the splitmix64 finaliser); each seed is another hash function."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = table = np.multiply.accumulate(steps)
    return table[:n]


@dataclass
class Words:
    """Words of consecutive texts. ``doc`` is each word's text (0-based),
    ``first`` the position of each text's first word with one more entry at the
    end, ``begin`` and ``end`` the word's byte range in the joined texts."""

    key: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    text_begin: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words_of(texts: pa.Array, lower: bool = True) -> Words:
    """Lower-case A-Z, unless told not to, and cut every text at spaces and \\t..\\r. Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[off[0] : off[-1]] if data is not None else np.zeros(0, np.uint8)
    off = off - off[0]
    inside = _IN_WORD[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[off] = True
    before = np.concatenate([[False], inside[:-1]]) if len(raw) else inside
    after = np.concatenate([inside[1:], [False]]) if len(raw) else inside
    begin = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[raw] * _power_table(_BASE, len(raw)), out=sums[1:])
    key = mix((sums[end] - sums[begin]) * _power_table(pow(_BASE, -1, 2**64), len(raw) + 1)[begin])
    first = np.searchsorted(begin, off)
    return Words(key, np.repeat(np.arange(n), np.diff(first)), first, begin, end, off)


def shingles(words: Words, size: int, short_as_one: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``size`` consecutive words: key, text and first word of each.

    With ``short_as_one`` a text with fewer words, but at least one, gives one
    run of all its words.
    """
    n = len(words.key)
    run = np.zeros(max(0, n - size + 1), dtype=np.uint64)
    for i in range(size):
        run = mix(run ^ words.key[i : i + len(run)], i + 1)
    whole = words.doc[: len(run)] == words.doc[size - 1 :] if len(run) else np.zeros(0, bool)
    key, doc, at = run[whole], words.doc[: len(run)][whole], np.flatnonzero(whole)
    if short_as_one:
        short = np.flatnonzero((words.counts > 0) & (words.counts < size))
        more = np.zeros(len(short), dtype=np.uint64)
        for i in range(size - 1):
            has = words.counts[short] > i
            more[has] = mix(more[has] ^ words.key[words.first[short[has]] + i], i + 101)
        key, doc, at = np.concatenate([key, more]), np.concatenate([doc, short]), np.concatenate([at, words.first[short]])
        order = np.argsort(doc, kind="stable")
        key, doc, at = key[order], doc[order], at[order]
    return key, doc, at


def text_chunks(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one piece hold about ``size`` bytes, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let the steps that ``job`` runs send texts to Python a few megabytes at a time.

    Batches of 10,000 long texts take several times their size in the JVM and in each Python
    worker. The session's own setting holds again afterwards, and so for what the returned frame still has to do.
    """
    @wraps(job)
    def run(docs: DataFrame, *args: object, **options: object) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(BATCH_SETTING)
        conf.set(BATCH_SETTING, BATCH_BYTES)
        try:
            return job(docs, *args, **options)
        finally:
            conf.set(BATCH_SETTING, before)

    return run


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns that a job needs, so that no other column can clash with its own."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
