"""The corpus pipeline from raw documents to token windows, on tables made up for the tests."""

from __future__ import annotations

import gc
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from ledgerfold.llm import decontaminate
from ledgerfold.llm.tokens import WordEncoder
from tests.llm.test_corpus_jobs import prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose and shouted prose with labels, a row stored twice, a near copy and a long text that is one benchmark item."""
    path = tmp_path_factory.mktemp("tables")
    good = [(i, prose(i, 80 + i % 40)) for i in range(120)]
    bad = [(200 + i, prose(500 + i, 80).upper().replace(" ", "!! ")) for i in range(120)]
    leaked = prose(9001, 6000)
    edited = good[5][1].split()
    edited[40] = "edited"
    rows = good + bad + [good[3], (400, " ".join(edited)), (401, leaked), (402, "Before it. " + leaked + "\nAfter it."), (403, good[7][1])]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t), 1) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars int, found int")
    docs.repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in [*range(0, 120, 2), *range(200, 320, 2)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", leaked), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == names
        kept[name] = sorted(r.doc_id for r in docs.collect())
    clean = set(range(120))
    assert len(clean - set(kept["quality"])) <= 3 and len([i for i in kept["quality"] if 200 <= i < 320]) <= 3
    assert kept["near copies"].count(3) == 1 and not {400, 403} & set(kept["near copies"])
    assert clean & set(kept["quality"]) == clean & set(kept["benchmark passages"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert 401 not in texts and all(r.n_chars == len(r.text) for r in docs.collect())
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == set(texts)


def test_workers_drop_the_token_encoder_with_the_job(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").repartition(8)
    assert corpus_pipeline.pack(spark, docs, folder).count()

    def encoders(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sum(type(x) is WordEncoder for x in gc.get_objects())])], names=["n"])

    assert {r.n for r in docs.mapInArrow(encoders, "n long").collect()} == {0}


def test_without_labels_nothing_is_rejected(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.drop_low_quality(spark, docs, str(tmp_path)).count() == docs.count()


def test_cut_texts_match_brute_force(spark):
    pick = random.Random(2)
    rows, benchmark = [], [prose(7000 + i, 14).split() for i in range(6)]
    for i in range(80):
        words = []
        for _ in range(pick.randint(0, 6)):
            item = pick.choice(benchmark)
            at = pick.randint(0, 4)
            words += prose(i * 31 + len(words), pick.randint(0, 9)).split() + item[at : at + pick.randint(8, 14)]
        rows.append((i, " ".join(words), "h", [1]))
    docs = spark.createDataFrame(rows, "doc_id int, text string, hits string, found array<int>")
    items = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(benchmark)], "item_id int, text string")
    got = {r.doc_id: r for r in decontaminate.without_benchmark(docs, items).collect()}
    windows = {tuple(w[j : j + 10]) for w in benchmark for j in range(5)}
    for i, text, *_ in rows:
        words = text.split()
        gone = {k for j in range(len(words)) if tuple(words[j : j + 10]) in windows for k in range(j, j + 10)}
        assert got[i].text.split() == [w for j, w in enumerate(words) if j not in gone]
        assert (got[i].hits, got[i].found) == ("h", [1])
    long = prose(8000, 60_000)
    one = spark.createDataFrame([(1, long)], "doc_id int, text string")
    assert decontaminate.without_benchmark(one, one.withColumnRenamed("doc_id", "item_id")).first().text == ""
