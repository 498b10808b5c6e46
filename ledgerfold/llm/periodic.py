"""Find stretches of a text that repeat with a period, and collapse them.

A run is a maximal stretch of words that equal the words one period later. Each
run of several periods holds a Lyndon word of that length: a stretch that is
smaller than all its proper suffixes, in the order of the words or in the
reverse one. The first phase of Baier's suffix sorting finds the longest Lyndon
word at every position in linear time. It keeps suffixes in groups that share
such a word and handles the groups from the largest down; a suffix that stands
just before members of the current group takes them over and moves up. Where
the same length follows itself often enough, the stretch is extended in both
directions as far as words agree one period apart.

All words of a long enough run stand in three-word pieces that recur in the
text, so only stretches of such pieces are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.words import Words, id_and_text, mix, shingles, text_chunks, words_of

LEAST_LENGTH, LEAST_EXPONENT = 6, 4


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position of a sequence of numbers 0, 1, ..."""
    n = len(ranks)
    order = np.argsort(ranks, kind="stable")
    members: list[list[int]] = [m.tolist() for m in np.split(order, np.cumsum(np.bincount(ranks))[:-1])]
    group = ranks.tolist()
    lower, upper = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    # Positions not handled yet are linked in both directions; n is the end and n + 1 the beginning.
    after, before = [*range(1, n + 1), n, 0], [n + 1, *range(n), n]
    length = [0] * n
    current = len(members) - 1
    while current >= 0:
        heads: list[int] = []
        taken: list[int] = []
        for i in members[current]:
            if group[i] != current:  # has moved up
                continue
            left, right = before[i], after[i]
            length[i] = right - i
            after[left], before[right] = right, left
            if heads and heads[-1] == left:
                taken[-1] += 1
            elif left < n:
                heads.append(left)
                taken.append(1)
        members[current] = []
        # In a lower group those followed by the most members of this one are the largest, so they move up first.
        for most in sorted(set(taken), reverse=True):
            made: dict[int, int] = {}
            for head, times in zip(heads, taken):
                if times != most:
                    continue
                old = group[head]
                new = made.get(old)
                if new is None:
                    new = made[old] = len(members)
                    members.append([])
                    lower.append(old)
                    upper.append(upper[old])
                    lower[upper[old]] = upper[old] = new
                members[new].append(head)
                group[head] = new
        current = lower[current]
    return np.array(length, dtype=np.int64)


def agreeing(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on agree one by one, going forward (``step`` 1) or backward (-1)."""
    limit = len(words) - max(a, b) if step > 0 else min(a, b) + 1
    found, size = 0, 16
    while found < limit:
        size = min(size, limit - found)
        first, second = a + step * found, b + step * found
        if step > 0:
            differ = words[first : first + size] != words[second : second + size]
        else:
            differ = (words[first - size + 1 : first + 1] != words[second - size + 1 : second + 1])[::-1]
        if differ.any():
            return found + int(differ.argmax())
        found += size
        size *= 2
    return found


def runs_of(words: np.ndarray, begin: int, end: int, least_length: int, least_exponent: int) -> set[tuple[int, int, int]]:
    """Start, length and period of the runs that have a part in ``words[begin:end]`` and long enough there."""
    ranks = np.unique(words[begin:end], return_inverse=True)[1]
    found: set[tuple[int, int, int]] = set()
    for order in (ranks, ranks.max() - ranks):
        length = lyndon_lengths(order)
        at = np.arange(len(length))
        repeated = np.ones(len(length), dtype=bool)
        # A run of e periods holds its Lyndon word e - 1 times or more, each one the longest at its place.
        for times in range(1, least_exponent - 1):
            later = at + times * length
            repeated &= later < len(length)
            repeated &= length[np.minimum(later, len(length) - 1)] == length
        reached: dict[int, int] = {}
        for i in np.flatnonzero(repeated).tolist():
            period = int(length[i])
            first, second = begin + i, begin + i + period
            if second + period <= reached.get(period, 0):  # in the stretch just extended
                continue
            forward, back = agreeing(words, first, second, 1), agreeing(words, first - 1, second - 1, -1) if first else 0
            whole = forward + back + period
            reached[period] = first - back + whole
            if whole >= max(least_length, least_exponent * period):
                found.add((first - back, whole, period))
    return found


def recurring_stretches(words: Words, least_length: int) -> Iterator[tuple[int, int, int]]:
    """Text, first and last word (exclusive) of the stretches in which each three-word piece recurs in its text."""
    key, doc, at = shingles(words, 3)
    own = mix(key ^ mix(doc.astype(np.uint64), 1))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    recurs = np.zeros(len(words.key) + 1, dtype=bool)
    recurs[at[order[1:][same]]] = recurs[at[order[:-1][same]]] = True
    change = np.flatnonzero(np.diff(np.concatenate([[False], recurs])))
    begins, ends = change[::2], change[1::2] + 2
    # Pieces of two texts never touch, since a text's last two words begin none.
    long = ends - begins >= least_length
    return zip(words.doc[begins[long]].tolist(), begins[long].tolist(), ends[long].tolist())


def joined(texts: pa.Array, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of every text with one space between them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if data is None or not len(words.key):
        return pa.array([""] * len(texts), pa.string())
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]].copy()
    begin, end, doc = words.begin[kept], words.end[kept], words.doc[kept]
    edges = np.zeros(len(raw) + 1, dtype=np.int8)
    edges[begin] += 1
    edges[end] -= 1
    taken = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    # White space stands before every word but a text's first; one byte of it becomes the space.
    spaces = begin[1:][doc[1:] == doc[:-1]] - 1
    raw[spaces] = 32
    taken[spaces] = True
    ends = np.concatenate([[0], np.cumsum(taken)])[words.text_begin]
    buffers = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(raw[taken])]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())


RUN_TYPE = "array<struct<start: long, length: long, period: long>>"


def periodic_runs(
    docs: DataFrame, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row.

    Words are what stands between spaces and \\t..\\r, upper and lower case apart. ``runs`` lists, by
    start and period, the maximal stretches that repeat with their smallest ``period`` and have
    ``least_length`` words and ``least_exponent`` periods (3 or more) at least. ``collapsed`` is the text with only the
    first period of each run, its words joined by one space. A null or empty text has no runs and
    an empty ``collapsed``; repeated rows are handled each for itself; an empty table gives no rows.
    """
    kept = id_and_text(docs, id_col, text_col)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = words_of(chunk.column(1), lower=False)
            runs: list[set[tuple[int, int, int]]] = [set() for _ in range(chunk.num_rows)]
            stays = np.ones(len(words.key), dtype=bool)
            for doc, begin, end in recurring_stretches(words, least_length):
                first, last = int(words.first[doc]), int(words.first[doc + 1])
                runs[doc] |= runs_of(words.key[first:last], begin - first, end - first, least_length, least_exponent)
            for doc, own in enumerate(runs):
                for start, length, period in own:
                    begin = int(words.first[doc]) + start
                    stays[begin + period : begin + length] = False
            listed = [[{"start": s, "length": n, "period": p} for s, n, p in sorted(own, key=lambda r: (r[0], r[2]))] for own in runs]
            fields = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [chunk.column(0), pa.array(listed, pa.list_(fields)), joined(chunk.column(1), words, stays)], names=["doc_id", "runs", "collapsed"])

    return kept.mapInArrow(find, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, runs {RUN_TYPE}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the most periods, compared without rounding; of equal ones the first, then that of the smallest period."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def run_digest(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs``: how many runs it has, the strongest one, and checksums of all runs and of the collapsed text."""
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
