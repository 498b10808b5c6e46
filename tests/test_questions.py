import statistics

import pytest
from pyspark.sql import functions as F

from ledgerfold.functions import text as T
from ledgerfold.plans import questions
from tests.oracle import assert_matches_sql

CASES = [
    (questions.question_text_clean, questions.QUESTION_TEXT_CLEAN_SQL),
    (questions.question_number_mask, questions.QUESTION_NUMBER_MASK_SQL),
    (questions.question_contraction_expand, questions.QUESTION_CONTRACTION_EXPAND_SQL),
    (questions.question_vocabulary, questions.QUESTION_VOCABULARY_SQL),
    (questions.question_token_encode, questions.QUESTION_TOKEN_ENCODE_SQL),
    (questions.question_token_decode, questions.QUESTION_TOKEN_DECODE_SQL),
    (questions.word_vector_coverage, questions.WORD_VECTOR_COVERAGE_SQL),
    (questions.question_term_replace, questions.QUESTION_TERM_REPLACE_SQL),
    (questions.question_mean_vectors, questions.QUESTION_MEAN_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_questions_match_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), sql, d)


def _one(spark, text, expr):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(expr(F.col("text"))).first()[0]


def test_number_mask_example(spark):
    assert _one(spark, "7 42 123 2018 1234567", T.mask_numbers) == "7 ## ### #### #####"
    assert _one(spark, "7 42 123 2018 1234567", T.masked_digit_count) == 2 + 3 + 4 + 7


def test_cleaning_profiles(spark):
    raw = "  Héllo,  (World)!\tIt's \"ok\"?  "
    assert _one(spark, raw, T.clean_basic) == "h llo, (world)! it's \"ok\"?"
    assert _one(spark, raw, T.clean_padded) == 'h llo ,   ( world )  !  its  " ok "  ?'


def test_text_stats_against_python(spark):
    rows = [(1, "Hello World hello 😀 ÉTÉ"), (2, ""), (3, "a b  c")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in questions.text_stats(df).collect()}
    for doc_id, t in rows:
        r = got[doc_id]
        assert r.total_length == len(t)
        assert r.capitals == sum(1 for ch in t if ch.isupper())
        assert r.num_words == len(t.split())
        assert r.num_unique_words == len(set(t.split()))
    assert got[2].caps_vs_length is None and got[2].words_vs_unique is None


def test_char_encode_against_python(spark):
    rows = [(1, "Abc? ‘x’ ñ😀"), (2, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in questions.encode_chars(df, 16).collect()}
    ids = {ch: i + 2 for i, ch in enumerate(T.CHAR_ALPHABET)}
    want = [ids.get(ch, 1) for ch in rows[0][1].lower()][:16]
    want += [0] * (16 - len(want))
    assert got[1].char_ids == want and got[1].unknown == want.count(1)
    assert got[2].char_ids == [0] * 16 and got[2].unknown == 0


def test_token_encode_examples(spark):
    vocab = spark.createDataFrame([("a", 5, 3), ("b", 6, 2), ("c", 7, 1), ("d", 8, 1)], "word string, id int, count bigint")
    docs = spark.createDataFrame([(1, "a b"), (2, "a b c d"), (3, None)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in questions.encode_tokens(docs, vocab, 4).collect()}
    assert got[1].ids == [5, 6, 2, 0] and got[2].ids == [5, 6, 7, 8] and got[2].n_tokens == 4
    assert got[3].ids == [2, 0, 0, 0] and got[3].n_tokens == 0


def test_decode_round_trip(spark, sf_dir):
    docs = questions.texts(spark, sf_dir)
    vocab = questions.vocabulary(docs)
    dec = questions.decode_tokens(questions.encode_tokens(docs, vocab, 30), vocab)
    cleaned = docs.select("doc_id", F.array_join(T.clean_tokens(F.col("text")), " ").alias("c"),
                          F.size(T.clean_tokens(F.col("text"))).alias("n"))
    j = dec.join(cleaned, "doc_id").where((F.col("n") <= 29) & F.col("c").isNotNull())
    assert j.where(F.col("decoded") != F.col("c")).count() == 0


def test_terms_are_replaced_once(spark):
    rows = [(1, "nothing in that theatre"), (2, None), (3, ""), (4, "ininthethat\n howdoes\u00a0howdo \u00fc"), (5, "no match\n"), (6, "thing")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.corrected, r.replaced) for r in questions.replaced_terms(df).collect()}
    assert got == {
        1: ("noobject on the theater", 4), 2: (None, None), 3: ("", 0), 4: ("ononthatthe\n how does\u00a0how do \u00fc", 6),
        5: ("no match\n", 0), 6: ("object", 1)}


def test_embedding_table(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        docs, vectors = questions.texts(spark, folder), questions.Tables(spark, folder).embeddings
        vocab = questions.vocabulary(docs)
        rows = questions.embedding_table(vocab, vectors, seed=3).collect()
        own = {r.vec_id: r.embedding for r in vectors.collect() if r.embedding is not None}
        assert sorted(r.id for r in rows) == sorted(r.id for r in vocab.collect())
        assert all(r.known == int(r.id >= 3 and r.id in own) and (not r.known or r.vector == own[r.id]) for r in rows)
        noise = {r.word: tuple(r.vector) for r in rows if not r.known}
        assert len(set(noise.values())) == len(noise) and {len(v) for v in noise.values()} == {max(map(len, own.values()))}
        again = questions.embedding_table(vocab.repartition(7), vectors.repartition(3), seed=3).collect()
        assert {r.word: tuple(r.vector) for r in again if not r.known} == noise
        other = {r.word: tuple(r.vector) for r in questions.embedding_table(vocab, vectors, seed=4).collect() if not r.known}
        assert other.keys() == noise.keys() and all(other[w] != noise[w] for w in noise)
        drawn, source = [x for v in noise.values() for x in v], [x for v in own.values() for x in v]
        if len(drawn) >= 10_000:
            assert abs(statistics.fmean(drawn) - statistics.fmean(source)) < 0.05 * statistics.pstdev(source)
            assert abs(statistics.pstdev(drawn) / statistics.pstdev(source) - 1) < 0.05


def test_mean_vectors_move_each_vector_once_per_block(spark):
    """Every document uses the same word many times; its vector is not sent along for every use."""
    docs = spark.range(0, 400, numPartitions=4).select(F.col("id").alias("doc_id"), F.repeat(F.lit("red blue "), 200).alias("text"))
    vocab = spark.createDataFrame([("red", 3, 1), ("blue", 4, 1)], "word string, id int, count long")
    vectors = spark.createDataFrame([(3, [1.0, 2.0]), (4, [3.0, 6.0])], "vec_id long, embedding array<float>")
    pooled = questions.mean_word_vectors(docs, vocab, vectors)
    rows = pooled.collect()
    assert {(r.n_tokens, tuple(r.mean_vector)) for r in rows} == {(400, (2.0, 4.0))} and len(rows) == 400
    plan = pooled._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [doc_id" not in plan  # that would gather one vector per token
