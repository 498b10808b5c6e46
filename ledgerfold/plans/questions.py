"""Question texts: cleaning, statistics, vocabulary and fixed-length encodings.

Texts live in a ``documents``-shaped table (doc_id, text). Cleaning and
statistics are per-row expressions. The vocabulary is a word count
(exploded tokens, combined map-side) whose ids come from a range-partitioned
sort, never a single-partition window. Encoding joins exploded tokens to
the vocabulary by word and rebuilds each document's id list in token
order, so neither the vocabulary nor any document passes through the
driver.

The ``*_SQL`` constants state the same results in plain SQL; the tests
compare both.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from ledgerfold.functions.hashing import seeded_normal
from ledgerfold.functions.text import (
    EOS_ID,
    RESERVED_WORDS,
    UNK_ID,
    char_id_map,
    clean_basic,
    clean_padded,
    clean_tokens,
    code_points,
    expand_contractions,
    mask_numbers,
    masked_digit_count,
    pad_right,
    replace_terms,
    words,
)
from ledgerfold.operators.ordering import ordered_running
from ledgerfold.sources.tables import Tables


def texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Tables(spark, sf_dir).documents.select("doc_id", "text")


# ---------------------------------------------------------------- cleaning

def clean_texts(docs: DataFrame) -> DataFrame:
    t = F.col("text")
    return docs.select("doc_id", clean_basic(t).alias("clean1"), clean_padded(t).alias("clean2"))


def question_text_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_texts(texts(spark, sf_dir))


_WL = "regexp_replace(regexp_replace(text, '[^A-Za-z0-9(),!?''`\"]', ' ', 'g'), '\\s{2,}', ' ', 'g')"

QUESTION_TEXT_CLEAN_SQL = f"""
SELECT doc_id, lower(trim({_WL})) clean1,
  lower(trim(regexp_replace(regexp_replace({_WL}, '[''`]', '', 'g'), '([(),!?"])', ' \\1 ', 'g'))) clean2
FROM documents
"""


def masked_texts(docs: DataFrame) -> DataFrame:
    t = F.col("text")
    return docs.select("doc_id", mask_numbers(t).alias("masked"), masked_digit_count(t).alias("digits_masked"))


def question_number_mask(spark: SparkSession, sf_dir: str) -> DataFrame:
    return masked_texts(texts(spark, sf_dir))


QUESTION_NUMBER_MASK_SQL = """
SELECT doc_id,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(text, '[0-9]{5,}', '#####', 'g'),
    '[0-9]{4}', '####', 'g'), '[0-9]{3}', '###', 'g'), '[0-9]{2}', '##', 'g') masked,
  (length(text) - length(regexp_replace(text, '[0-9]{2,}', '', 'g')))::INT digits_masked
FROM documents
"""


def expanded_texts(docs: DataFrame) -> DataFrame:
    expanded, replaced = expand_contractions(F.col("text"))
    return docs.select("doc_id", expanded.alias("expanded"), replaced.alias("replaced"))


def question_contraction_expand(spark: SparkSession, sf_dir: str) -> DataFrame:
    return expanded_texts(texts(spark, sf_dir))


_CONTRACTION_SQL_MAP = (
    "MAP {'can''t': 'cannot', 'won''t': 'will not', 'don''t': 'do not', 'i''m': 'i am', 'it''s': 'it is', "
    "'isn''t': 'is not', 'aren''t': 'are not', 'didn''t': 'did not'}"
)

QUESTION_CONTRACTION_EXPAND_SQL = f"""
WITH t AS (SELECT doc_id, string_split(regexp_replace(text, '[’‘´`]', '''', 'g'), ' ') toks FROM documents)
SELECT doc_id,
  CASE WHEN toks IS NULL THEN NULL ELSE array_to_string(list_transform(toks, lambda x: coalesce({_CONTRACTION_SQL_MAP}[x], x)), ' ') END expanded,
  CASE WHEN toks IS NULL THEN NULL ELSE len(list_filter(toks, lambda x: {_CONTRACTION_SQL_MAP}[x] IS NOT NULL)) END::INT replaced
FROM t
"""


def text_stats(docs: DataFrame) -> DataFrame:
    t = F.col("text")
    w = words(t)
    n_words = F.size(w)
    n_unique = F.size(F.array_distinct(w))
    length = F.length(t)
    caps = F.regexp_count(t, F.lit("\\p{Lu}"))
    return docs.where(t.isNotNull()).select(
        "doc_id", length.cast("int").alias("total_length"), caps.cast("int").alias("capitals"),
        F.try_divide(caps.cast("double"), length.cast("double")).alias("caps_vs_length"),
        n_words.cast("int").alias("num_words"), n_unique.cast("int").alias("num_unique_words"),
        F.try_divide(n_unique.cast("double"), n_words.cast("double")).alias("words_vs_unique"),
    )


def question_text_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return text_stats(texts(spark, sf_dir))


# ---------------------------------------------------------------- vocabulary

def vocabulary(docs: DataFrame, max_words: int | None = None) -> DataFrame:
    """(word, id, count): reserved ids 0-2, then words by descending count,
    ties by word (UTF-8 byte order)."""
    spark = docs.sparkSession
    tokens = docs.select(F.explode(clean_tokens(F.col("text"))).alias("word"))
    counts = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    ranked = ordered_running(counts, [F.col("count").desc(), F.col("word").asc()])
    if max_words is not None:
        ranked = ranked.where(F.col("_pos") < max_words)
    words_ = ranked.select("word", (F.col("_pos") + len(RESERVED_WORDS)).cast("int").alias("id"), "count")
    reserved = spark.createDataFrame(
        [(w, i, 0) for w, i in RESERVED_WORDS], "word string, id int, count bigint"
    )
    return reserved.unionByName(words_)


def question_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return vocabulary(texts(spark, sf_dir))


_TOKENS_SQL = f"list_filter(string_split(lower(trim({_WL})), ' '), lambda x: x <> '')"

QUESTION_VOCABULARY_SQL = f"""
WITH w AS (SELECT unnest({_TOKENS_SQL}) word FROM documents),
c AS (SELECT word, count(*) "count" FROM w GROUP BY 1)
SELECT '<pad>' word, 0 id, 0::BIGINT "count" UNION ALL SELECT '<unk>', 1, 0 UNION ALL SELECT '<eos>', 2, 0
UNION ALL SELECT word, (row_number() OVER (ORDER BY "count" DESC, word) + 2)::INT id, "count" FROM c
"""


def encode_tokens(docs: DataFrame, vocab: DataFrame, length: int = 30) -> DataFrame:
    """Fixed-length word-id lists: ids (unknown words 1), end marker 2,
    truncated to ``length`` and right-padded with 0."""
    toks = docs.select("doc_id", F.coalesce(clean_tokens(F.col("text")), F.array().cast("array<string>")).alias("_t"))
    n = toks.select("doc_id", F.size("_t").cast("int").alias("n_tokens"))
    # Only the first length-1 tokens can survive truncation after the end marker.
    exploded = toks.select("doc_id", F.posexplode("_t").alias("pos", "word")).where(F.col("pos") < length)
    ided = exploded.join(vocab.select("word", "id"), "word", "left").select(
        "doc_id", "pos", F.coalesce("id", F.lit(UNK_ID)).alias("id")
    )
    lists = ided.groupBy("doc_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "id"))), lambda s: s["id"]).alias("_ids")
    )
    j = n.join(lists, "doc_id", "left")
    ids = F.concat(F.coalesce("_ids", F.array().cast("array<int>")), F.array(F.lit(EOS_ID)))
    return j.select("doc_id", pad_right(ids, length).alias("ids"), "n_tokens")


def question_token_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = texts(spark, sf_dir)
    return encode_tokens(docs, vocabulary(docs), 30)


QUESTION_TOKEN_ENCODE_SQL = f"""
WITH v AS ({QUESTION_VOCABULARY_SQL}),
t AS (SELECT doc_id, coalesce({_TOKENS_SQL}, []) toks FROM documents),
e AS (SELECT doc_id, len(toks) n, generate_subscripts(toks, 1) i, unnest(toks) w FROM t),
ids AS (SELECT e.doc_id, list(coalesce(v.id, 1) ORDER BY i) l FROM e LEFT JOIN v ON v.word = e.w GROUP BY 1),
enc_full AS (SELECT t.doc_id, len(t.toks)::INT n_tokens, list_concat(coalesce(ids.l, []), [2]) l FROM t LEFT JOIN ids USING (doc_id))
SELECT doc_id, list_concat(l[1:30], list_transform(range(greatest(0, 30 - len(l[1:30]))), lambda x: 0))::INT[] ids, n_tokens FROM enc_full
"""


def encode_chars(docs: DataFrame, length: int = 1014) -> DataFrame:
    """Character ids over the fixed alphabet (unknown 1, padding 0)."""
    m = char_id_map()
    chars = F.coalesce(code_points(F.lower(F.col("text"))), F.array().cast("array<string>"))
    ids = F.transform(F.slice(chars, 1, length), lambda c: F.coalesce(F.try_element_at(m, c), F.lit(UNK_ID)))
    padded = pad_right(ids, length)
    return docs.select("doc_id", padded.alias("char_ids")).select(
        "doc_id", "char_ids", F.size(F.filter("char_ids", lambda x: x == UNK_ID)).cast("int").alias("unknown")
    )


def question_char_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    return encode_chars(texts(spark, sf_dir))


def decode_tokens(encoded: DataFrame, vocab: DataFrame) -> DataFrame:
    """Id lists back to text, skipping padding and end markers."""
    exploded = encoded.select("doc_id", F.posexplode("ids").alias("pos", "id")).where(~F.col("id").isin(0, EOS_ID))
    worded = exploded.join(vocab.select("id", "word"), "id", "left")
    lists = worded.groupBy("doc_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "word"))), lambda s: s["word"]), " ").alias("decoded")
    )
    return encoded.select("doc_id").join(lists, "doc_id", "left").select(
        "doc_id", F.coalesce("decoded", F.lit("")).alias("decoded")
    )


def question_token_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = texts(spark, sf_dir)
    vocab = vocabulary(docs)
    return decode_tokens(encode_tokens(docs, vocab, 30), vocab)


QUESTION_TOKEN_DECODE_SQL = f"""
WITH v AS ({QUESTION_VOCABULARY_SQL}), enc AS ({QUESTION_TOKEN_ENCODE_SQL}),
e AS (SELECT doc_id, generate_subscripts(ids, 1) i, unnest(ids) id FROM enc)
SELECT enc.doc_id, coalesce((SELECT string_agg(v.word, ' ' ORDER BY e.i) FROM e JOIN v ON v.id = e.id
                             WHERE e.doc_id = enc.doc_id AND e.id NOT IN (0, 2)), '') decoded
FROM enc
"""


# ---------------------------------------------------------------- coverage

def vector_coverage(vocab: DataFrame, vectors: DataFrame, top: int = 10) -> DataFrame:
    """Share of vocabulary words and token occurrences with a vector, and the
    most frequent words without one (a top-k report, bounded by ``top``)."""
    words_ = vocab.where(F.col("id") >= len(RESERVED_WORDS))
    have = vectors.where(F.col("embedding").isNotNull()).select(F.col("vec_id").cast("int").alias("id")).distinct()
    j = words_.join(have.withColumn("_has", F.lit(1)), "id", "left")
    covered = F.col("_has").isNotNull()
    missing = j.where(~covered).orderBy(F.col("count").desc(), F.col("word").asc()).limit(top)
    ordered = [r.word for r in sorted(missing.collect(), key=lambda r: (-r["count"], r.word.encode()))]
    stats = j.agg(
        F.count(F.lit(1)).alias("words"),
        F.count_if(covered).alias("covered_words"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.when(covered, F.col("count"))), F.lit(0)).cast("bigint").alias("covered_tokens"),
    )
    return stats.select(
        "words", "covered_words", F.try_divide(F.col("covered_words").cast("double"), F.col("words")).alias("word_coverage"),
        "tokens", "covered_tokens", F.try_divide(F.col("covered_tokens").cast("double"), F.col("tokens")).alias("token_coverage"),
        F.array(*[F.lit(w) for w in ordered]).cast("array<string>").alias("top_missing"),
    )


def word_vector_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    return vector_coverage(vocabulary(t.documents.select("doc_id", "text")), t.embeddings)


WORD_VECTOR_COVERAGE_SQL = f"""
WITH v AS ({QUESTION_VOCABULARY_SQL}),
w AS (SELECT v.*, EXISTS (SELECT 1 FROM embeddings e WHERE e.vec_id = v.id AND e.embedding IS NOT NULL) has FROM v WHERE id >= 3)
SELECT count(*) words, count(*) FILTER (WHERE has) covered_words,
  CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE has) / count(*) END word_coverage,
  coalesce(sum("count"), 0)::BIGINT tokens, coalesce(sum("count") FILTER (WHERE has), 0)::BIGINT covered_tokens,
  CASE WHEN coalesce(sum("count"), 0) = 0 THEN NULL ELSE coalesce(sum("count") FILTER (WHERE has), 0) / sum("count") END token_coverage,
  coalesce((SELECT list(word ORDER BY "count" DESC, word) FROM (SELECT * FROM w WHERE NOT has ORDER BY "count" DESC, word LIMIT 10)), []) top_missing
FROM w
"""


#: Characters of text whose word vectors are averaged together.
BLOCK_CHARACTERS = 8_000_000


def _block_means(texts_: pa.Table, vectors: pa.Table) -> pa.Table:
    """Mean word vector of every document in a block, from the vectors of the block's words."""
    found = vectors["word"].combine_chunks().dictionary_encode()
    rows = vectors["embedding"].combine_chunks()
    values = rows.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), -1)
    # A word id with several vectors counts once for each.
    word_sums = np.zeros((len(found.dictionary), values.shape[1]))
    np.add.at(word_sums, found.indices.to_numpy(), values)
    word_counts = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))

    lists = texts_["words"].combine_chunks()
    docs = texts_["doc_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    owner = docs.indices.to_numpy()[pc.list_parent_indices(lists).to_numpy()]
    word = pc.fill_null(pc.index_in(lists.flatten(), value_set=found.dictionary), -1).to_numpy()
    owner, word = owner[word >= 0], word[word >= 0]
    order = np.argsort(owner, kind="stable")
    owner, word = owner[order], word[order]
    sums = np.zeros((len(docs.dictionary), values.shape[1]))
    counts = np.bincount(owner, weights=word_counts[word], minlength=len(sums)).astype(np.int32)
    for at in range(0, len(word), 50_000):  # vectors of all words at once would take much memory
        part = owner[at:at + 50_000]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        sums[part[starts]] += np.add.reduceat(word_sums[word[at:at + 50_000]], starts, axis=0)
    kept = np.flatnonzero(counts)
    means = sums[kept] / counts[kept, None]
    ends = np.arange(len(kept) + 1, dtype=np.int32) * values.shape[1]
    return pa.table({"doc_id": docs.dictionary.take(pa.array(kept)), "n_tokens": counts[kept],
                     "mean_vector": pa.ListArray.from_arrays(ends, means.ravel())})


def mean_word_vectors(docs: DataFrame, vocab: DataFrame, vectors: DataFrame) -> DataFrame:
    """Element-wise mean of the word vectors of each document's tokens
    (tokens whose vocabulary id has a vector), as a pooled text feature.

    Documents are dealt into blocks of bounded text. A block receives the vector
    of each of its distinct words once, so vectors are not moved for every token."""
    characters = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    block = F.pmod(F.xxhash64("doc_id"), F.lit(characters // BLOCK_CHARACTERS + 1))
    dealt = docs.select(block.alias("block"), "doc_id", clean_tokens(F.col("text")).alias("words"))
    known = vocab.where(F.col("id") >= len(RESERVED_WORDS)).select("word", "id").join(
        vectors.where(F.col("embedding").isNotNull()).select(F.col("vec_id").cast("int").alias("id"), "embedding"), "id")
    needed = dealt.select(F.col("block").alias("used_in"), F.explode(F.array_distinct("words")).alias("word")).distinct()
    schema = StructType([docs.schema["doc_id"], StructField("n_tokens", IntegerType()), StructField("mean_vector", ArrayType(DoubleType()))])

    def means(texts_: pa.Table, found: pa.Table) -> pa.Table:
        if not texts_.num_rows or not found.num_rows:
            return to_arrow_schema(schema).empty_table()
        return _block_means(texts_, found).cast(to_arrow_schema(schema))

    return dealt.groupBy("block").cogroup(
        needed.join(known, "word").select("used_in", "word", "embedding").groupBy("used_in")).applyInArrow(means, schema)


def question_mean_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = Tables(spark, sf_dir)
    docs = t.documents.select("doc_id", "text")
    return mean_word_vectors(docs, vocabulary(docs), t.embeddings)


QUESTION_MEAN_VECTORS_SQL = f"""
WITH v AS ({QUESTION_VOCABULARY_SQL}),
t AS (SELECT doc_id, unnest({_TOKENS_SQL}) word FROM documents),
j AS (
  SELECT t.doc_id, e.embedding FROM t JOIN v ON v.word = t.word AND v.id >= 3
  JOIN embeddings e ON e.vec_id = v.id AND e.embedding IS NOT NULL
),
n AS (SELECT doc_id, count(*)::INT n_tokens FROM j GROUP BY 1),
p AS (SELECT doc_id, generate_subscripts(embedding, 1) i, unnest(embedding)::DOUBLE x FROM j),
m AS (SELECT doc_id, i, avg(x) a FROM p GROUP BY 1, 2)
SELECT n.doc_id, n.n_tokens, (SELECT list(a ORDER BY i) FROM m WHERE m.doc_id = n.doc_id) mean_vector FROM n
"""


# ---------------------------------------------------------------- spelling corrections

#: Spellings and their corrections.
CORRECTIONS = {
    "howdoes": "how does", "howdo": "how do", "theatre": "theater", "that": "the", "the": "that",
    "thing": "object", "ing": "in", "in": "on",
}


def replaced_terms(docs: DataFrame, terms: dict[str, str] = CORRECTIONS) -> DataFrame:
    """Texts with all listed spellings corrected in one pass, so that no correction is corrected again."""
    corrected, replaced = replace_terms(F.col("text"), terms)
    return docs.select("doc_id", corrected.alias("corrected"), replaced.alias("replaced"))


def question_term_replace(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replaced_terms(texts(spark, sf_dir))


_TERMS_SQL = "|".join(sorted(CORRECTIONS, key=len, reverse=True))
_CORRECTIONS_SQL = "MAP {" + ", ".join(f"'{a}': '{b}'" for a, b in CORRECTIONS.items()) + "}"

QUESTION_TERM_REPLACE_SQL = f"""
WITH t AS (SELECT doc_id, regexp_split_to_array(text, '{_TERMS_SQL}') between_, regexp_extract_all(text, '{_TERMS_SQL}') terms FROM documents)
SELECT doc_id,
  CASE WHEN terms IS NOT NULL THEN array_to_string(list_transform(between_, lambda b, i: b || coalesce({_CORRECTIONS_SQL}[terms[i]], '')), '') END corrected,
  len(terms)::INT replaced
FROM t
"""


# ---------------------------------------------------------------- embedding table

def embedding_table(vocab: DataFrame, vectors: DataFrame, seed: int = 0) -> DataFrame:
    """A vector for every vocabulary word: its own where ``vectors`` has one, else noise.

    Noise follows a normal distribution with the mean and deviation of all stored components and is
    computed from the seed, the word and the position, so no partitioning changes it.
    """
    own = vectors.where(F.col("embedding").isNotNull()).select(F.col("vec_id").cast("bigint").alias("_vec_id"), "embedding")
    spread = own.select(F.size("embedding").alias("_n"), F.explode("embedding").alias("_x")).agg(
        F.coalesce(F.max("_n"), F.lit(0)).alias("length"), F.avg("_x").alias("mean"), F.stddev_pop("_x").alias("deviation")).first()
    named = F.when(F.col("id") >= len(RESERVED_WORDS), F.col("id").cast("bigint"))
    matched = vocab.join(own, named == F.col("_vec_id"), "left")
    noise = F.array().cast("array<float>")
    if spread["length"]:
        places = F.sequence(F.lit(1), F.lit(spread["length"]))
        noise = F.transform(places, lambda i: (spread["mean"] + spread["deviation"] * seeded_normal(seed, F.col("word"), i)).cast("float"))
    return matched.select(
        "id", "word", F.when(F.col("_vec_id").isNotNull(), 1).otherwise(0).alias("known"),
        F.coalesce(F.col("embedding").cast("array<float>"), noise).alias("vector"))


def question_embedding_table(spark: SparkSession, sf_dir: str, seed: int = 0) -> DataFrame:
    return embedding_table(vocabulary(texts(spark, sf_dir)), Tables(spark, sf_dir).embeddings, seed)
