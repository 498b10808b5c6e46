"""How text filters interact when they are applied one after another.

A document's failed filters form a bit mask, so a whole table shrinks to a few
counts for each mask. A recursive query then extends every order of filters by
one unused filter at a time, joins the counts and carries the bits of the
filters applied so far. Each level of the recursion gives the figures of that
step: what the filter removes, and what others had removed before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.session import cut_lineage
from ledgerfold.sources.tables import read_table

#: Spark SQL over ``docs`` (doc_id, text, key, words) for each filter: true where a document fails it.
FILTERS = {
    "A": "size(words) < 100",
    "B": "100 * size(array_distinct(words)) < 80 * size(words)",
    "C": "100 * length(regexp_replace(text, '[^A-Z]+', '')) > 10 * length(text)",
    "D": "text rlike '[#$%&*|]'",
}
#: The filter for texts that a document with a smaller id holds already.
REPEAT = "E"

ORDERS_SQL = """
WITH RECURSIVE orders (part, filter_order, applied, step, letter, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
    SELECT part, '', 0, 0, '', 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
    UNION ALL
    SELECT c.part, concat(o.filter_order, f.letter), o.applied | f.bit, o.step + 1, f.letter,
           aggregate(filter(c.cells, x -> x.mask & (o.applied | f.bit) = 0), 0L, (s, x) -> s + x.n),
           aggregate(filter(c.cells, x -> x.mask & f.bit != 0 AND x.mask & o.applied = 0), 0L, (s, x) -> s + x.n),
           aggregate(filter(c.cells, x -> x.mask & f.bit != 0 AND x.mask & o.applied != 0), 0L, (s, x) -> s + x.n),
           aggregate(filter(c.cells, x -> x.mask = f.bit), 0L, (s, x) -> s + x.n),
           aggregate(filter(c.cells, x -> x.mask & f.bit != 0 AND x.mask & o.applied = 0), 0L, (s, x) -> s + x.good),
           aggregate(filter(c.cells, x -> x.mask & f.bit != 0 AND x.mask & o.applied = 0), 0L, (s, x) -> s + x.toxic)
    FROM orders o JOIN {cells} c ON o.part = c.part
    LATERAL VIEW inline(filter(c.letters, x -> o.applied & x.bit = 0)) f AS letter, bit
)
SELECT * FROM orders WHERE step > 0 LIMIT ALL
"""


def failure_masks(docs: DataFrame, filters: dict[str, str], repeat: str | None, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` for every row; bit i is set if the i-th filter fails."""
    source = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    split = source.select("*", F.explode(F.array(words)).alias("words"))  # the generator keeps the words from being cut once for each filter
    bits: Column = F.lit(0)
    for i, condition in enumerate(filters.values()):
        bits = bits + F.when(F.expr(condition), 1 << i).otherwise(0)
    masks = split.select("doc_id", "part", bits.alias("mask"), F.sha2("text", 256).alias("key"))
    if repeat is None:
        return masks.drop("key")
    first = source.groupBy(F.sha2("text", 256).alias("key")).agg(F.min("doc_id").alias("first_id")).where("first_id is not null")
    # Joined by text and id together, so that many copies of a text do not meet in one task.
    same = (masks["key"] == first["key"]) & (masks["doc_id"] == first["first_id"])
    later = F.when(F.col("doc_id").isNotNull() & F.col("first_id").isNull(), 1 << len(filters)).otherwise(0)
    return masks.join(first, same, "left").select("doc_id", "part", (F.col("mask") + later).alias("mask"))


def audit_filters(
    docs: DataFrame, labels: DataFrame, filters: dict[str, str] = FILTERS, repeat: str | None = REPEAT,
    id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
) -> DataFrame:
    """For each part of ``docs`` (each value of ``part_col``, null as an empty string), each order
    of all filters and each step: documents ``kept`` after it and ``removed`` in it; those
    failing its filter that were removed before (``redundant``); those failing no other
    (``unique_fails``); removed ones labelled good and toxic; and ``shapley``, what this step's filter
    removes in the part, summed over all orders.

    A null text counts as an empty one. Documents with equal texts fail ``repeat`` but for the smallest id;
    rows without an id never do, and rows stored twice under one id share its fate. Several
    labels of one id count as good or toxic if one of them says so; without labels nothing is lost.
    An empty table gives no rows.
    """
    letters = list(filters) + ([repeat] if repeat else [])
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = failure_masks(docs, filters, repeat, id_col, text_col, part_col)
    counts = masks.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    # At most 2 ^ filters cells for each part.
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    names = F.array(*[F.struct(F.lit(c).alias("letter"), F.lit(1 << i).alias("bit")) for i, c in enumerate(letters)])
    cells = cut_lineage(cells.withColumn("letters", names))
    steps = cut_lineage(docs.sparkSession.sql(ORDERS_SQL, cells=cells))
    whole = steps.where(F.col("step") == len(letters)).select("part", F.col("filter_order").alias("whole"))
    # Orders that begin alike share the rows of their common steps.
    each = whole.select("part", "whole", F.explode(F.transform(F.sequence(F.lit(1), F.length("whole")), lambda n: F.substring("whole", F.lit(1), n))).alias("filter_order"))
    return each.join(steps, ["part", "filter_order"]).select(
        "part", F.col("whole").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "letter")).alias("shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five common filters remove from the documents of each language, in every order."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
