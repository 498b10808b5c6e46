"""The filter audit against a plain count over every order, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from ledgerfold.llm import filter_audit


def fails(rows: list[tuple]) -> list[set[str]]:
    found = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A"} if len(words) < 100 else set()
        failed |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        failed |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        earlier = [i for i, t, _ in rows if i is not None and doc_id is not None and i < doc_id and (t or "") == text]
        found.append(failed | ({"E"} if earlier else set()))
    return found


def brute_force(rows: list[tuple], marks: dict[int, tuple]) -> dict[tuple, tuple]:
    failed, result = fails(rows), {}
    for part in {r[2] or "" for r in rows}:
        own = [(f, *marks.get(r[0], (0, 0))) for r, f in zip(rows, failed) if (r[2] or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                before = len([d for d in own if letter in d[0]]) - len(gone)
                left = [d for d in left if letter not in d[0]]
                only = len([d for d in own if d[0] == {letter}])
                share[letter] += len(gone)
                result[part, "".join(order), step] = [len(left), len(gone), before, only, sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for key in [k for k in result if k[0] == part]:
            result[key].append(share[key[1][key[2] - 1]])
    return {k: tuple(v) for k, v in result.items()}


def test_every_order_matches_a_plain_count(spark):
    pick = random.Random(3)
    texts = [None, "", " \n", "SHOUT", "a # b", " ".join(f"w{i}" for i in range(120)), "same word " * 80, "É" * 5 + " LOUD | x" * 60]
    texts += [" ".join(pick.choice(["One", "two", f"n{i}", "R&D", "LOUD"]) for _ in range(pick.choice([20, 130]))) + f" {' '.join(f'u{j}' for j in range(pick.choice([0, 400])))}" for i in range(12)]
    rows = [(i if i != 7 else None, pick.choice(texts), pick.choice(["en", "de", None, "é"])) for i in range(160)]
    rows += rows[20:24]  # rows stored twice
    marks = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 160, 3)}
    docs = spark.createDataFrame([(*r, "clashing", 1) for r in rows], "doc_id bigint, text string, lang string, key string, mask int")
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()] + [(None, 1, 1), (1, None, None)], "doc_id bigint, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(docs.repartition(5), labels).collect()}
    assert got == brute_force(rows, marks) and len(got) == 4 * 600
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert {tuple(r)[7:9] for r in filter_audit.audit_filters(docs, labels.limit(0)).collect()} == {(0, 0)}


def test_a_long_text_and_many_parts(spark):
    rows = [(i, "word " * (600_000 if i == 5 else i), f"lang{i}") for i in range(1, 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels, repeat=None).where("filter_order = 'BACD' and part = 'lang5'").orderBy("step").collect()
    assert [(r.removed, r.redundant) for r in got] == [(1, 0), (0, 0), (0, 0), (0, 0)]
