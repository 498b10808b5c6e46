"""Find passages of benchmark items in training texts and take them out.

Both sides are cut into words (runs of letters, digits and non-ASCII
characters, A-Z lowered). The hashes of the items' word windows form a small
table that is broadcast to the tasks; every window of every text is looked up
in it, and the few hits are compared word by word before they count. The main
path is DataFrame functions only.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.sources.tables import read_table

WINDOW = 10
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
BROADCAST_WINDOWS = 2_000_000


def words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, BETWEEN_WORDS), lambda w: w != "")


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once for each row, however often lambdas read it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def window_hashes(words_col: str, width: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.size(words_col) - width + 1), lambda i: F.xxhash64(F.slice(words_col, i, width)))


def benchmark_windows(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """Distinct windows: ``width`` words, their ``hash``, the ``words`` and the sorted ``items`` that hold them.

    An item of fewer words than a window is one window; items without words, or without an id, have none.
    """
    items = benchmark.where(F.col(item_col).isNotNull()).select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    items = computed(items.select("item", "text"), "all", F.coalesce(words(F.col("text")), F.array().cast("array<string>"))).where(F.size("all") > 0)
    width = F.least(F.size("all"), F.lit(window))
    at = items.select("item", "all", width.alias("width"), F.explode(F.sequence(F.lit(1), F.size("all") - width + 1)).alias("at"))
    return (
        at.select("item", "width", F.slice("all", F.col("at"), F.col("width")).alias("words"))
        .groupBy("width", "words").agg(F.array_sort(F.collect_set("item")).alias("items"))
        .select("width", F.xxhash64("words").alias("hash"), "words", "items")
    )


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", keep: Sequence[str] = (),
) -> DataFrame:
    """``doc_id``, ``text``, ``found``, and ``kept``, a struct of the columns named in ``keep``, for every row of ``docs``.

    ``found`` lists the benchmark windows that occur in the text, with the
    0-based word ``at`` which each starts, its ``width`` in words and its
    ``items``; it is empty when there is none, and for a null text. Repeated rows each keep
    their own. The windows are broadcast up to ``BROADCAST_WINDOWS`` of them and
    joined by hash beyond that.
    """
    grams = benchmark_windows(benchmark, window, item_col, item_text_col)
    sizes = {r["width"]: r["n"] for r in grams.groupBy("width").agg(F.count("*").alias("n")).collect()}  # at most one row a width
    kept_columns = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.lit(None)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), kept_columns.alias("kept"))
    if not sizes:
        return texts.withColumn("found", F.expr("cast(array() as array<struct<at: int, width: int, items: array<string>>>)"))
    small = sum(sizes.values()) <= BROADCAST_WINDOWS
    each = computed(texts.select("doc_id", "text"), "all", words(F.col("text"))).select("doc_id", "all")
    hits = None
    for width in sorted(sizes):
        windows = each.where(F.size("all") >= width).select("doc_id", F.posexplode(window_hashes("all", width)).alias("at", "hash"))
        own = grams.where(F.col("width") == width)
        found = windows.join(F.broadcast(own) if small else own, "hash").select("doc_id", F.struct("at", "width", "words", "items").alias("hit"))
        hits = found if hits is None else hits.unionAll(found)
    hits = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_set("hit").alias("hits"))
    joined = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left")
    joined = computed(joined, "all", F.when(F.col("hits").isNotNull(), words(F.col("text"))))
    same = F.filter("hits", lambda h: F.slice("all", h["at"] + 1, h["width"]) == h["words"])
    kept = F.transform(same, lambda h: F.struct(h["at"].alias("at"), h["width"].alias("width"), h["items"].alias("items")))
    return joined.select("doc_id", "text", "kept", F.coalesce(kept, F.array()).alias("found"))


def hit_words(found: Column) -> Column:
    """0-based positions of all words inside a benchmark window."""
    return F.array_distinct(F.flatten(F.transform(found, lambda h: F.sequence(h["at"], h["at"] + h["width"] - 1))))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def left_stretches(found: Column, n_words: Column) -> Column:
    """``begin`` (from 1) and ``n`` of the stretches of words outside all windows, in order."""
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<begin: int, n: int>>").alias("left"))

    def up_to(state: Column, at: Column) -> Column:
        gap = F.struct((state["end"] + 1).alias("begin"), (at - state["end"]).alias("n"))
        return F.when(at > state["end"], F.concat(state["left"], F.array(gap))).otherwise(state["left"])

    def step(state: Column, hit: Column) -> Column:
        return F.struct(F.greatest(state["end"], hit["at"] + hit["width"]).alias("end"), up_to(state, hit["at"]).alias("left"))

    windows = F.array_sort(F.transform(found, lambda h: F.struct(h["at"].alias("at"), h["width"].alias("width"))))
    return bound(F.aggregate(windows, start, step), lambda state: up_to(state, n_words))


def without_hits(text: Column, found: Column) -> Column:
    """The text without the words in benchmark windows and what follows them up to the next word."""
    pieces = F.regexp_extract_all(text, F.lit(f"({WORD}[^0-9A-Za-z\\x{{80}}-\\x{{10FFFF}}]*)"), 1)
    lead = F.regexp_extract(text, r"^([\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*)", 1)
    rest = bound(pieces, lambda p: F.array_join(F.transform(
        left_stretches(found, F.size(p)), lambda s: F.array_join(F.slice(p, s["begin"], s["n"]), "")), ""))
    return F.when(F.size(found) == 0, text).otherwise(F.concat(lead, rest))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text and any others) with benchmark passages cut from ``text``."""
    hits = benchmark_hits(docs, benchmark, keep=docs.columns)
    cut = without_hits(F.col("text"), F.col("found")).alias("text")
    return hits.select(*[cut if c == "text" else F.col(f"kept.`{c}`") for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    hits = benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda h: h["items"]))))
    n_hit = F.size(hit_words(F.col("found"))).cast("long")
    return hits.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
