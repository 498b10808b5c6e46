"""A byte-level convolutional classifier of text quality.

A text is cut into overlapping chunks of ``WIDTH`` bytes that start every
``STRIDE`` bytes, so they cover it from end to end. Learned filters read each
chunk through a learned byte embedding, the strongest answer of every filter
over all chunks is kept, and a logistic unit combines them into the
probability that the text is good. Nothing but the text's bytes goes in.

The network is small: it is fitted in numpy on a bounded sample of labelled
texts and then sent to the tasks that score the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.words import id_and_text, text_chunks
from ledgerfold.sources.tables import read_table

WIDTH, STRIDE, EMBEDDING, FILTERS = 16, 8, 8, 32
SCORE_BYTES = 1 << 19


def chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, zero-padded so that no chunk spans two of
    them, and the number of each text's first chunk."""
    sizes = np.array([-(-max(len(t), 1) // STRIDE) * STRIDE + WIDTH - STRIDE for t in texts])
    begins = np.cumsum(sizes) - sizes
    data = np.zeros(int(sizes.sum()), dtype=np.uint8)
    for begin, text in zip(begins.tolist(), texts):
        data[begin : begin + len(text)] = np.frombuffer(text, dtype=np.uint8)
    return data, begins // STRIDE


@dataclass
class Network:
    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float
    fitted: bool = True

    def answers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chunks' embedded bytes, and every filter's answer to each."""
        values = np.ascontiguousarray(self.embedding[data]).reshape(-1)
        n = (len(data) - WIDTH) // STRIDE + 1
        step = values.strides[0]
        chunks = np.lib.stride_tricks.as_strided(values, (n, WIDTH * EMBEDDING), (STRIDE * EMBEDDING * step, step), writeable=False)
        return chunks, np.maximum(chunks @ self.filters + self.offsets, 0)

    def score(self, texts: list[bytes]) -> np.ndarray:
        data, first = chunked(texts)
        strongest = np.maximum.reduceat(self.answers(data)[1], first, axis=0)
        return 1 / (1 + np.exp(-(strongest @ self.weights + self.bias).astype(np.float64)))


def fit_network(texts: list[bytes], good: np.ndarray, steps: int = 1200, batch: int = 32, rate: float = 3e-3, seed: int = 7) -> Network:
    """Adam on the log loss. The gradient of a maximum reaches one chunk for each filter and text."""
    random = np.random.default_rng(seed)
    net = Network(
        random.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        random.normal(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), random.normal(0, 0.1, FILTERS).astype(np.float32), 0.0,
    )
    bias = np.zeros(1, np.float32)
    params = [net.embedding, net.filters, net.offsets, net.weights, bias]
    first_moment, second_moment = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    epochs = -(-steps // -(-len(texts) // batch)) if texts else 0
    step, total = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for begin in range(0, len(order), batch):
            rows = order[begin : begin + batch]
            data, first = chunked([texts[i] for i in rows])
            chunks, answer = net.answers(data)
            ends = [*first[1:].tolist(), len(answer)]
            best = np.stack([a + answer[a:b].argmax(axis=0) for a, b in zip(first.tolist(), ends)])
            strongest = answer[best, np.arange(FILTERS)]
            error = (1 / (1 + np.exp(-(strongest @ net.weights + net.bias))) - good[rows]) / len(rows)
            back = np.where(strongest > 0, error[:, None] * net.weights, 0).astype(np.float32)
            picked = chunks[best]
            to_bytes = (back[:, :, None] * net.filters.T).reshape(-1, EMBEDDING)
            of_bytes = data[best[:, :, None] * STRIDE + np.arange(WIDTH)].reshape(-1)
            to_embedding = np.stack([np.bincount(of_bytes, to_bytes[:, k], 256) for k in range(EMBEDDING)], axis=1)
            gradients = [to_embedding, np.einsum("df,dfw->wf", back, picked), back.sum(axis=0), strongest.T @ error, error.sum(keepdims=True)]
            step += 1
            pace = rate * (1 - step / (total + 1))
            for p, g, m, v in zip(params, gradients, first_moment, second_moment):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            net.bias = float(bias[0])
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column, sample: int = 6000) -> Network:
    """Fit on labelled texts whose id meets ``learn``.

    ``sample`` bounds the texts brought to the driver, half of them for each
    label and chosen by a hash of the id. The labels' true shares, counted over
    all learnable rows, then set the final bias. Rows whose label or id is null
    are not learned from. Without both labels every text gets the share of the
    good ones, or a half when there is none.
    """
    known = labels.where(learn & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    shares = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    chosen = None
    for label in sorted(shares):
        some = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
        chosen = some if chosen is None else chosen.unionAll(some)
    rows = [] if chosen is None else (
        docs.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select(F.encode(F.coalesce("text", F.lit("")), "utf-8"), "quality").collect()
    )
    texts, good = [bytes(r[0]) for r in rows], np.array([r[1] for r in rows], dtype=np.float32)
    if len(set(good.tolist())) < 2:
        net = fit_network([], good)
        net.weights[:] = 0
        net.fitted = False
        share = (shares.get(1, 0) + 0.5) / (sum(shares.values()) + 1)
        net.bias = float(np.log(share / (1 - share)))
        return net
    net = fit_network(texts, good)
    net.bias += float(np.log(shares[1] / shares[0]) - np.log(good.sum() / (len(good) - good.sum())))
    return net


def score_quality(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` in [0, 1] for every row; a null text counts as an
    empty one, repeated rows are scored each time, an empty table gives no row."""
    model = docs.sparkSession.sparkContext.broadcast(net)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, size=SCORE_BYTES):
            texts = [t or b"" for t in chunk.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([chunk.column(0), pa.array(model.value.score(texts), pa.float64())], names=["doc_id", "score"])

    kept = id_and_text(docs, id_col, text_col)
    return kept.mapInArrow(score, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, score double")


GOOD_FROM = 0.7


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, which no fit ever sees."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the held-out ones marked."""
    docs = id_and_text(read_table(spark, folder, "documents"))
    net = fit_quality(docs, read_table(spark, folder, "labels"), ~held_out(F.col("doc_id")))
    return score_quality(docs, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, net: Network, least: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more.

    A network that had no labels to learn from rejects nothing.
    """
    if not net.fitted:
        return docs
    model = docs.sparkSession.sparkContext.broadcast(net)
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, column=place, size=SCORE_BYTES):
            texts = [t or b"" for t in chunk.column(place).cast(pa.binary()).to_pylist()]
            yield chunk.filter(pa.array(model.value.score(texts) >= least))

    return docs.mapInArrow(keep, docs.schema)
