"""Runs of repeated words against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from ledgerfold.llm import periodic


def lyndon_by_comparison(s: list[int]) -> list[int]:
    return [max(k for k in range(1, len(s) - i + 1) if all(s[i : i + k] < s[j : i + k] for j in range(i + 1, i + k))) for i in range(len(s))]


def runs_by_comparison(words: list[str], least: int = 6, exponent: int = 4) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // exponent + 1):
        start = 0
        while start < len(words) - q:
            end = start
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(least, exponent * q) and (start, length) not in found:
                found[start, length] = q
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def test_longest_lyndon_words(spark):
    pick = random.Random(1)
    for _ in range(400):
        s = [pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randint(1, 24))]
        ranks = np.unique(s, return_inverse=True)[1]
        assert periodic.lyndon_lengths(ranks).tolist() == lyndon_by_comparison(ranks.tolist())


def odd_texts() -> list[str | None]:
    pick = random.Random(2)
    texts: list[str | None] = [None, "", " \t\r\n", "one", "a a a a a a", "a a a a a", "A a A a A a A a", " x y\x85 " * 5, "  ha\tha\n\nha ha ha ha", "abc " * 40_000]
    for _ in range(700):
        base = [pick.choice("abcd") for _ in range(pick.randint(0, 12))]
        for _ in range(pick.randint(0, 3)):
            unit = [pick.choice("abc" if pick.random() < 0.7 else ["é", "Long-word", "c"]) for _ in range(pick.randint(1, 7))]
            base += (unit * 9)[: pick.randint(1, 8 * len(unit))] + [pick.choice("abcd") for _ in range(pick.randint(0, 5))]
        texts.append(pick.choice([" ", "\n "]).join(base))
    return texts + texts[10:13]


def test_runs_and_collapsed_texts_match_brute_force(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, [1], "x") for i, t in enumerate(texts)], "doc_id bigint, text string, runs array<int>, best string")
    got = {r.doc_id: r for r in periodic.periodic_runs(docs.repartition(3)).collect()}
    digests = {r.doc_id: r for r in periodic.run_digest(docs).collect()}
    some = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = runs_by_comparison(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in got[i].runs] == want, text
        gone = {w for s, n, q in want for w in range(s + q, s + n)}
        collapsed = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert got[i].collapsed == collapsed
        best = min(want, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        d = digests[i]
        assert (d.n_runs, d.start, d.length, d.period) == (len(want), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in want).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
        some += len(want)
    assert some > 500
    assert periodic.run_digest(docs.limit(0)).count() == 0


@pytest.mark.parametrize("exponent", [3, 5])
def test_other_exponents(spark, exponent):
    texts = [t for t in odd_texts() if len(t or "") < 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in periodic.periodic_runs(docs, 6, exponent).collect():
        assert [tuple(x) for x in r.runs] == runs_by_comparison(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""), 6, exponent)
