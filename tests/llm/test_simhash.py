"""Fingerprint groups against brute force, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from ledgerfold.llm import simhash


def fingerprint_by_bits(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(r.encode("utf-8"), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids: list[int], codes: list[int]) -> dict[int, int]:
    group = {i: i for i in ids}
    for a, x in zip(ids, codes):
        for b, y in zip(ids, codes):
            if (x ^ y).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_documents_match_brute_force(spark):
    pick = random.Random(4)
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "Two words", "É é", "nbsp \u0085joined words\x1chere too", "long " * 200_000]
    for _ in range(60):
        words = [pick.choice(["Alpha", "beta", "γ", "delta", "漢字"]) + str(pick.randrange(50)) for _ in range(pick.choice([1, 2, 9, 400, 4000]))]
        texts.append("  ".join(words))
        words[pick.randrange(len(words))] = "edited"
        texts.append(re.sub("[a-z]", lambda m: m.group().upper(), "\n".join(words)))
    ids = [(i * 7) % 1009 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts)] + [(None, "one", 1, "x"), (ids[4], "ONE", 1, "x")], "doc_id bigint, text string, code int, part string")
    codes = [fingerprint_by_bits(t) for t in texts]
    group = components(ids, codes)
    rows = simhash.fingerprint_groups(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 2
    want = {i: (c, group[i]) for i, c in zip(ids, codes)}
    assert all((r.code % 2**64, r.component_id) == want[r.doc_id] for r in rows if r.doc_id is not None)
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert len(set(group.values())) < len(set(codes))
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0


def close_codes(n: int) -> np.ndarray:
    """Made-up fingerprints: some random, some a few changed bits away from others."""
    pick = np.random.default_rng(6)
    codes = pick.integers(0, 2**64, n, dtype=np.uint64)
    for i in range(n // 3, n):
        code = int(codes[pick.integers(0, i)])
        for _ in range(pick.integers(1, 6)):
            code ^= 1 << int(pick.integers(0, 64))
        codes[i] = code
    return np.unique(codes)


def test_index_finds_every_close_pair():
    codes = close_codes(3000)
    group = np.repeat([5, 9, 11], [1000, 1, len(codes) - 1001])
    want = np.arange(len(codes))
    near = (np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3) & (group[:, None] == group[None, :])
    for a, b in np.argwhere(near):
        if want[a] != want[b]:
            want[want == max(want[a], want[b])] = min(want[a], want[b])
    got = simhash.linked_codes(codes, group, 3)
    assert len({(a, b) for a, b in zip(want.tolist(), got.tolist())}) == len(set(want.tolist())) == len(set(got.tolist()))


@pytest.mark.parametrize("most", [1 << 20, 40])
def test_close_codes_meet_in_bounded_groups(spark, most):
    codes = close_codes(2500)
    # A hot group: made-up fingerprints that agree in their first 40 bits.
    codes = np.unique(np.concatenate([codes, (np.uint64(0xABCDE12345) << np.uint64(24)) | np.random.default_rng(1).integers(0, 1 << 24, 500, dtype=np.uint64)]))
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "code long")
    parts = simhash.meeting_groups(table, most)
    if most == 40:
        assert parts.groupBy("part").count().agg(F.max("count")).first()[0] < 150
    held = {}
    for code, part in parts.collect():
        held.setdefault(code % 2**64, set()).add(part)
    for a, b in np.argwhere(np.triu(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3, 1)):
        assert held[int(codes[a])] & held[int(codes[b])]
