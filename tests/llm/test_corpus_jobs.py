"""Corpus jobs against brute force, on small rows made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerfold.llm import decontaminate, jaccard, language_model, licences, packing, passages, quality, revisits, search, token_files
from ledgerfold.llm.components import connected_components

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "né", "lo", "shi", "mar") for b in ("n", "ta", "lle", "s", "gor", "ö", "fi", "dex")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def odd_texts() -> list[tuple[int, str | None]]:
    long, base = prose(1, 6000), prose(2, 120)
    edited = base.split()
    edited[60] = "changed"
    texts = [None, "", "  \n\t ", "one", "One two", base, base, base.upper(), " ".join(edited), long, prose(3, 70) + " " + base, "a  b\n\n c\x85d 漢字 🙂 it's 12,5%", "x " * 300]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a clashing name", 1.5) for i, t in odd_texts()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, score double")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def ids_of(file: str, text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, file))
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], dtype="<u4")


def test_packing_keeps_every_id_once(docs, no_docs):
    rows = packing.pack_documents(docs, "byte_bpe_50k.json", 1, window=256).collect()
    windows, by_doc = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append(r)
        by_doc[r.doc_id].append(r)
    for pieces in windows.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.length for r in pieces) == pieces[0].window <= 256
    for doc_id, text in odd_texts():
        whole = b"".join(bytes(r.ids) for r in sorted(by_doc[doc_id], key=lambda r: r.start))
        assert whole == ids_of("byte_bpe_50k.json", text, 1).tobytes()
    assert packing.pack_documents(no_docs, "byte_bpe_50k.json", 1).count() == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/some", "word_bpe_49k.json", 2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/some").collect()}
    start = 0
    for doc_id, text in odd_texts():
        ids = ids_of("word_bpe_49k.json", text, 2)
        assert (got[doc_id].start, got[doc_id].n_tokens, bytes(got[doc_id].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_no_texts_make_empty_token_files(spark, no_docs, tmp_path):
    token_files.write_token_files(no_docs, f"{tmp_path}/none", "word_bpe_49k.json", 2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(30)])
    lengths = token_files.code_lengths(counts, 12)
    assert lengths.max() == 12 and sum(2.0**-n for n in lengths.tolist()) == 1
    ids = np.random.default_rng(0).integers(0, 30, 5000)
    book = token_files.Codebook(np.arange(30), lengths)
    stream, offset = book.encode(ids)
    starts, runs = token_files.checkpoints(np.array([700, 1, 4299]))
    assert (book.decode(stream, offset[starts], runs) == ids).all()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_texts_match_brute_force(docs, no_docs, size, percent):
    sets, group = {}, {i: i for i, _ in odd_texts()}
    for i, text in odd_texts():
        w = (text or "").replace("\x85", "\u0085").encode().lower().split()
        sets[i] = {tuple(w[j : j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similarity_groups(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard.similarity_groups(no_docs, size, percent).count() == 0


def test_a_popular_passage_does_not_hide_or_make_links(spark):
    # Made-up texts of many lengths that all quote one passage; every third is an edited copy of the one before.
    pick, texts = random.Random(5), []
    for i in range(150):
        if i % 3 == 2:
            words = texts[-1].split()
            for _ in range(pick.randint(0, len(words) // 40)):
                words[pick.randrange(len(words))] = "edited"
        else:
            words = (prose(100 + i, pick.randint(0, 260)) + " " + prose(7, 60)).split()
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[j : j + 5]) for j in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: r.component_id for r in jaccard.similarity_groups(rows, 5, 80).collect()}
    assert got == dict(enumerate(group)) and 30 < len(set(group)) < 150


def test_short_near_copies_share_an_index_key():
    # Made-up sets of word-run hashes, as texts of 13 and 14 words have them; the second of each two differs in the last one.
    pick = np.random.default_rng(8)
    for size in (9, 10):
        first = pick.integers(0, 2**63, (6000, size), dtype=np.uint64)
        second = first.copy()
        second[:, -1] = pick.integers(0, 2**63, 6000, dtype=np.uint64)
        keys, of, _ = jaccard.index_entries(np.concatenate([first, second]).ravel(), np.full(12000, size), 80)
        a, b = (set(zip((of[side] % 6000).tolist(), keys[side].tolist())) for side in (of < 6000, of >= 6000))
        assert len({i for i, _ in a & b}) == 6000


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(90, 91), (91, 90)], "a bigint, b bigint")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_shared_passages_are_found_and_cut(spark, no_docs):
    shared = prose(7, 60)
    rows = [(1, prose(8, 200) + " " + shared), (2, shared + "\n" + prose(9, 90)), (3, prose(10, 300)), (4, None), (5, "short")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = passages.repeated_passages(docs)
    assert [tuple(r) for r in found.collect()] == [(2, 1, 0, 60)]
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left == dict(rows) | {2: prose(9, 90)}
    assert passages.repeated_passages(no_docs).count() == 0


def test_only_texts_that_were_cut_away_are_dropped(spark):
    rows = [(1, "some words", 10), (2, "copied words", 12), (3, None, None), (4, "", 0), (5, "  ", 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int")
    cut = docs.withColumn("text", F.when(F.col("doc_id") == 2, " ").otherwise(F.col("text")))
    assert [tuple(r) for r in corpus_pipeline.with_length(docs, cut).orderBy("doc_id").collect()] == [rows[0], *rows[2:]]


def test_stock_phrases_do_not_hide_a_passage(spark):
    # Made-up texts: unrelated earlier ones hold pieces of the passage that the last two share, each alone or all in one.
    shared = prose(20, 50).split()
    pieces = [" ".join(shared[i : i + 20]) for i in range(0, 31, 2)]
    alone = [prose(200 + i, 40) + " " + piece + " " + prose(300 + i, 40) for i, piece in enumerate(pieces)]
    apart = [" ".join(shared[i : i + 19]) for i in (0, 19, 38)]
    together = " ".join(piece + " " + prose(400 + i, 40) for i, piece in enumerate(apart))
    longer = [prose(500 + i, 40) + " " + " ".join(shared[i : i + 30]) + " " + prose(600 + i, 40) for i in range(0, 21, 2)]
    for earlier in (alone, [together], longer):
        texts = [*earlier, prose(21, 80) + " " + " ".join(shared), " ".join(shared) + " " + prose(22, 80)]
        found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
        assert [tuple(r) for r in found.collect()] == [(len(texts) - 1, len(texts) - 2, 0, 50)]


def test_compact_windows_match_brute_force():
    # Hashes with many ties, of texts that are longer and shorter than a window.
    pick, length = np.random.default_rng(4), 7
    text = np.repeat(np.arange(9), [40, 6, 7, 1, 90, 8, 30, 3, 55])
    hashes = pick.integers(0, 25, len(text)).astype(np.uint64) << np.uint64(40)
    expected = collections.defaultdict(lambda: (len(text), 0))
    for a in range(len(text)):
        for b in range(a + length, len(text) + 1):
            if text[a] == text[b - 1]:
                least = a + int(np.argmin(hashes[a:b]))
                expected[least] = min(expected[least][0], a), max(expected[least][1], b)
    begin, at, end = passages.compact_windows(hashes, text, length)
    assert {m: (b, e) for b, m, e in zip(begin.tolist(), at.tolist(), end.tolist())} == expected


def test_copies_with_their_own_edits_are_compared_with_few_texts(spark):
    # Made-up texts: copies of one text, each with a changed word in every 28, and an empty, a repeated and a very long one.
    base, rows = prose(30, 280).split(), []
    for i in range(60):
        words = base.copy()
        for j in range(i % 28, 280, 28):
            words[j] = f"edit{i}x{j}"
        rows.append((i, " ".join(words if i else base), 1, 2))
    rows += [(70, "", 1, 2), (71, rows[1][1], 1, 2), (71, rows[1][1], 1, 2), (72, prose(31, 60000), 1, 2), (None, rows[0][1], 1, 2)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string, key int, source_id int")).collect()
    assert {r.doc_id for r in found} == {*range(1, 60), 71} and len({(r.doc_id, r.source_id) for r in found}) < 3 * 60


def test_every_edited_passage_is_found(spark):
    # Made-up texts: each of the later half holds 50 words of one of the earlier half, with one word changed.
    pick, texts, edited = random.Random(6), [], []
    for i in range(300):
        words = prose(1000 + i, 50).split()
        texts.append(prose(2000 + i, 60) + " " + " ".join(words) + " " + prose(3000 + i, 60))
        words[pick.randint(5, 44)] = "edited"
        edited.append(prose(4000 + i, 60) + " " + " ".join(words) + " " + prose(5000 + i, 60))
    runs = [[tuple(t.split()[j : j + 5]) for j in range(len(t.split()) - 4)] for t in texts + edited]
    similar = {
        (300 + i, j) for i in range(300) for j in range(300)
        if (a := set(runs[300 + i][60:106])) & (b := set(runs[j][60:106])) and 5 * len(a & b) >= 4 * len(a | b)}
    rows = spark.createDataFrame(list(enumerate(texts + edited)), "doc_id bigint, text string")
    got = {(r.doc_id, r.source_id) for r in passages.repeated_passages(rows).collect()}
    assert got == similar and len(similar) == 300


def test_a_common_line_does_not_pair_all_its_texts(spark, monkeypatch):
    """Texts made up for the test: one passage, then words of their own around a line that all but the first hold."""
    passage, line = prose(70, 80), "this line stands in every one of them"
    rows = [(0, f"{passage} {prose(700, 60)}")]
    rows += [(i, f"{passage} {prose(700 + i, 12)} {line} {prose(800 + i, 60)}") for i in range(1, 61)]
    pairs, compared = [], passages.compared

    def counted(source, wanted, *args, **options):
        pairs.append(wanted.select("doc_id", "source_id").distinct().count())
        return compared(source, wanted, *args, **options)

    monkeypatch.setattr(passages, "compared", counted)
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id for r in found if r.end_word - r.first_word >= 80} == set(range(1, 61))
    assert sum(pairs) <= 3 * len(rows)


def test_the_filter_of_shared_entries_grows_with_them(spark):
    entries = spark.range(1000).select(F.xxhash64("id").alias("entry"))
    found = jaccard.entry_filter(entries)
    assert len(found) <= 8 * 1000
    assert jaccard.in_filter(found, np.array([r.entry for r in entries.collect()])).all()
    assert jaccard.in_filter(found, np.random.default_rng(1).integers(-2**63, 2**63, 10_000)).mean() < 0.1


def test_benchmark_passages_match_brute_force(spark, docs, no_docs):
    items = [(1, " ".join(prose(2, 120).split()[20:45])), (2, "ONE, two!"), (3, None), (4, ""), (5, prose(77, 30)), (1, "one")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, benchmark).withColumn("rest", decontaminate.without_hits(F.col("text"), F.col("found"))).collect()}
    base = odd_texts()[5]
    covered = {i for h in got[base[0]].found for i in range(h["at"], h["at"] + h["width"])}
    assert covered == set(range(20, 45))
    assert got[base[0]].rest.split() == base[1].split()[:20] + base[1].split()[45:]
    assert {tuple(h["items"]) for h in got[13].found} == {("1",), ("2",)}  # the text "One two"
    assert got[1].found == [] and got[1].text is None and len(got) == docs.count()
    assert decontaminate.benchmark_hits(no_docs, benchmark).count() == 0
    assert decontaminate.benchmark_hits(docs, benchmark.limit(0)).where("size(found) > 0").count() == 0


def test_word_probabilities(docs, no_docs):
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") != 16).collect()}
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in odd_texts()}
    counts = collections.Counter(w for i, ws in tokens.items() if i != 16 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score <= 0
    assert got[16].score > got[16].base_score
    assert language_model.score_texts(no_docs, F.lit(True)).count() == 0


def test_nonsense_scores_below_prose(spark):
    # Made-up texts: a few hundred of common and rare words to learn from, then an unknown text of such words and one of invented ones.
    pick = random.Random(12)
    rare = [f"{a}{b}" for a in WORDS for b in WORDS]

    def text(n: int) -> str:
        return " ".join(pick.choice(WORDS) if pick.random() < 0.8 else pick.choice(rare) for _ in range(n))

    rows = [(i, text(200)) for i in range(300)] + [(900, text(200)), (901, " ".join(f"qx{i}zz" for i in range(200)))]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id int, text string"), F.col("doc_id") < 900).collect()}
    assert got[901].n_known == 1 and got[901].score < got[900].score - 100
    assert got[901].score < got[901].n_tokens * -2


def test_quality_is_learned(spark):
    # Made-up texts: prose, and prose in which every word is shouted.
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).upper().replace(" ", "!! "), i % 2) for i in range(400)] + [(400, None, 1), (401, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    net = quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), F.col("doc_id") % 5 != 0)
    got = {r.doc_id: r.score for r in quality.score_quality(docs, net).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 402
    assert np.mean([(got[i] >= 0.5) == i % 2 for i in range(0, 400, 5)]) > 0.95
    one_label = quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), F.col("quality") == 1)
    assert quality.score_quality(docs.limit(3), one_label).where("score > 0.9").count() == 3


def test_search_matches_brute_force(spark):
    pick = np.random.default_rng(4)
    vectors = {i: np.round(pick.normal(size=6), 1).tolist() for i in range(700)}
    rows = [*vectors.items(), (900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = collections.defaultdict(list)
    for r in search.top_k_search(table, table.where("vec_id % 50 = 0"), k=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 64) for i, v in vectors.items()}
    for q in range(0, 700, 50):
        scored = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        assert got[q] == [(i, -s) for s, i in scored[:7]]
    assert set(got) == set(range(0, 700, 50))


def test_revisits_take_the_latest_response(spark):
    # Made-up archive records: (id, url, hour, kind, entity tag, body)
    rows = [
        (1, "http://www.A.org/x/", 1, "response", "v1", "one"), (2, "https://a.org/x#top", 5, "response", "v2", "two"),
        (3, "http://a.org:80/x", 3, "revisit", "v1", None), (4, "http://a.org/x", 6, "revisit", "v1", None),
        (5, "http://a.org/x", 7, "revisit", None, None), (6, "http://a.org/x", 0, "revisit", "v1", None), (7, None, 9, "revisit", None, None),
        (8, "http://b.org/", 9, "revisit", "v2", None),
    ]
    records = spark.createDataFrame(rows, "record_id int, url string, hour int, kind string, tag string, body string").select(
        "record_id", "url", F.timestamp_seconds(F.col("hour") * 3600).alias("captured_at"), "kind", "body",
        F.map_filter(F.create_map(F.lit("etag"), "tag", F.lit("date"), F.col("hour").cast("string"), F.lit("server"), F.lit("s")), lambda k, v: v.isNotNull()).alias("headers"))
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.response_id, r.status, r.body) for i, r in got.items()} == {
        3: (1, "resolved", "one"), 4: (2, "changed", None), 5: (2, "resolved", "two"), 6: (None, "missing", None), 7: (None, "missing", None), 8: (None, "missing", None)}
    assert got[5].headers == {"etag": "v2", "date": "7", "server": "s"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_revisits_compare_dates_without_tags_and_take_one_body(spark):
    # Made-up archive records: (id, page, hour, kind, headers, body); the first response is stored twice.
    rows = [
        (1, "a.org/x", 1, "response", {"last-modified": "Mon"}, "one"), (1, "a.org/x", 1, "response", {"last-modified": "Mon"}, "one"),
        (2, "a.org/x", 2, "revisit", {"etag": "v1", "last-modified": "Tue"}, None), (3, "a.org/x", 3, "revisit", {"etag": "v1", "last-modified": "Mon"}, None),
        (4, "a.org/x", 4, "revisit", None, None), (4, "a.org/x", 4, "revisit", None, None),
    ]
    records = spark.createDataFrame(rows, "record_id int, url string, hour int, kind string, headers map<string,string>, body string").withColumn(
        "captured_at", F.timestamp_seconds(F.col("hour") * 3600))
    got = sorted((r.record_id, r.status, r.body) for r in revisits.resolve_revisits(records).collect())
    assert got == [(2, "changed", None), (3, "resolved", "one"), (4, "resolved", "one"), (4, "resolved", "one")]


def test_licences_are_found_and_inherited(spark):
    rows = [
        ("lib/LICENSE", "Released under the MIT License."), ("lib/a/x.py", "code"), ("lib/a/y.py", "Licensed under the Apache License, Version 2.0. Then code."),
        ("lib/a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("lib/a/b/c/z.py", None), ("other/q.py", ""), (None, "text"),
    ]
    got = {r.path: (r.licence, r.origin, r.inherited_from) for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "lib/LICENSE": ("MIT", "own", None), "lib/a/x.py": ("MIT", "inherited", "lib/LICENSE"), "lib/a/y.py": ("Apache-2.0", "own", None),
        "lib/a/b/COPYING": ("GPL-3.0", "own", None), "lib/a/b/c/z.py": ("GPL-3.0", "inherited", "lib/a/b/COPYING"), "other/q.py": (None, "none", None), None: (None, "none", None)}


def test_standard_licences_are_told_apart(spark):
    texts = {path.stem: path.read_text() for path in licences.TEXTS.glob("*.txt")}
    # Made-up holders and code around the standard texts and notices.
    rows = [(f"{name}/LICENSE", text.replace("Copyright (c)", "Copyright (c) 2020 Some Holder"), name) for name, text in texts.items()]
    headings = [
        ("MIT License", "MIT"), ("The MIT License (MIT)", "MIT"), ("Licensed under the MIT License", "MIT"), ("SPDX-License-Identifier: MIT", "MIT"),
        ("BSD 3-Clause License", "BSD-3-Clause"), ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "GPL-2.0"),
        ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999", "LGPL-2.1"), ("// SPDX-License-Identifier: Zlib OR MIT", "Zlib OR MIT"),
        ("# " + texts["MIT"].split("\n\n")[2].replace("\n", "\n# ") + "\n\nimport os\nprint(os.name)", "MIT"),
    ]
    rows += [(f"h{i}/x.py", text, name) for i, (text, name) in enumerate(headings)]
    got = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string, name string")).collect()}
    assert got == {path: name for path, _, name in rows}
