"""Image and mask operators on images stored as one flat array per row.

An image of side ``s`` is an ``array<double>`` of s*s values in row-major
order (pixel (y, x) at index s*y + x). Keeping an image in one row means
per-image work (normalising, blurring, run-length coding, IoU, voting,
flips) is a higher-order array expression evaluated inside the task that
holds the row: no shuffle, no Python, and whole-stage code generation.
Pixel rows ``(id, y, x, value)`` are produced only where a job reports per
pixel.

Run-length text follows the usual segmentation convention: pixels are
numbered column-major from 1 (pixel (y, x) is s*x + y + 1), and the text is
"start length start length ..." over maximal runs, null for an empty mask.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_images(df: DataFrame, id_col: str, vec_col: str, side: int = 8, out: str = "px") -> DataFrame:
    """Rows whose vector holds at least side*side values, as (id, px) images
    of the first side*side values (as doubles)."""
    n = side * side
    v = F.col(vec_col)
    return df.where(v.isNotNull() & (F.size(v) >= n)).select(
        F.col(id_col), F.slice(v, 1, n).cast("array<double>").alias(out)
    )


def positions(n: int) -> Column:
    return F.sequence(F.lit(0), F.lit(n - 1))


def to_pixels(df: DataFrame, id_col: str, arrays: dict[str, Column], side: int = 8) -> DataFrame:
    """Pixel rows (id, y, x, <name>...) from same-length per-image arrays."""
    names = list(arrays)
    zipped = F.arrays_zip(*[arrays[k].alias(k) for k in names])
    exploded = df.select(F.col(id_col), F.posexplode(zipped).alias("_i", "_z"))
    return exploded.select(
        F.col(id_col), (F.col("_i") / side).cast("int").alias("y"), (F.col("_i") % side).cast("int").alias("x"),
        *[F.col("_z")[k].alias(k) for k in names],
    )


def threshold_mask(px: Column | str, threshold: float = 0.0) -> Column:
    """Boolean mask: pixel set when value > threshold."""
    return F.transform(_c(px), lambda v: v > F.lit(threshold))


def count_set(mask: Column) -> Column:
    return F.size(F.filter(mask, lambda b: b)).cast("int")


def coverage_class(coverage: Column, classes: int = 10) -> Column:
    """Smallest integer i with classes * coverage <= i."""
    return F.ceil(coverage * F.lit(classes)).cast("int")


def column_major(mask: Column, side: int) -> Column:
    """Reorder a row-major array column-major (position p holds pixel
    (p mod side, p div side)). Sorting (key, value) pairs reads the input
    once, so the cost stays linear-logarithmic even when ``mask`` is itself
    an expression."""
    keyed = F.transform(mask, lambda b, i: F.struct(((i % side) * side + (i / side).cast("int")).alias("k"), b.alias("b")))
    return F.transform(F.array_sort(keyed), lambda e: e["b"])


def run_length(mask: Column, side: int) -> tuple[Column, Column]:
    """(rle text or null, number of runs) of a row-major boolean mask.

    Each pixel is compared with its column-major neighbours through shifted
    copies of the array zipped together, so every array is read a fixed
    number of times (no per-element indexing into an expression).
    """
    n = side * side
    cm = column_major(mask, side)
    prev = F.concat(F.array(F.lit(False)), F.slice(cm, 1, n - 1))
    nxt = F.concat(F.slice(cm, 2, n - 1), F.array(F.lit(False)))
    z = F.arrays_zip(cm.alias("cur"), prev.alias("prev"), nxt.alias("next"))
    flags = F.transform(z, lambda e, i: F.struct(
        F.when(e["cur"] & ~e["prev"], i).otherwise(-1).alias("s"), F.when(e["cur"] & ~e["next"], i).otherwise(-1).alias("e")
    ))
    starts = F.filter(F.transform(flags, lambda f: f["s"]), lambda v: v >= 0)
    ends = F.filter(F.transform(flags, lambda f: f["e"]), lambda v: v >= 0)
    runs = F.zip_with(starts, ends, lambda a, b: F.concat_ws(" ", (a + 1).cast("string"), (b - a + 1).cast("string")))
    text = F.array_join(runs, " ")
    return F.when(text != "", text), F.size(starts).cast("int")


def rle_pairs(rle: Column) -> Column:
    """Parse run-length text into an array of (start, length) structs; null
    or empty text gives an empty array."""
    text = F.coalesce(rle, F.lit(""))
    starts = F.regexp_extract_all(text, F.lit("(\\d+)\\s+(\\d+)"), 1)
    lengths = F.regexp_extract_all(text, F.lit("(\\d+)\\s+(\\d+)"), 2)
    return F.zip_with(starts, lengths, lambda a, b: F.struct(a.cast("int").alias("start"), b.cast("int").alias("length")))


def rle_pixel_count(rle: Column) -> Column:
    return F.aggregate(rle_pairs(rle), F.lit(0), lambda acc, r: acc + r["length"]).cast("int")


def decode_rle(df: DataFrame, id_col: str, rle_col: str, side: int = 8) -> DataFrame:
    """Pixel rows (id, y, x) of the set pixels of run-length masks."""
    runs = df.select(F.col(id_col), F.explode(rle_pairs(F.col(rle_col))).alias("_r"))
    p = runs.select(
        F.col(id_col), F.explode(F.sequence(F.col("_r.start"), F.col("_r.start") + F.col("_r.length") - 1)).alias("_p")
    )
    return p.select(
        F.col(id_col), ((F.col("_p") - 1) % side).cast("int").alias("y"), ((F.col("_p") - 1) / side).cast("int").alias("x")
    )


def intersection_union(truth: Column, pred: Column) -> tuple[Column, Column]:
    both = F.zip_with(truth, pred, lambda a, b: a & b)
    either = F.zip_with(truth, pred, lambda a, b: a | b)
    return count_set(both), count_set(either)


def iou_score(inter: Column, union: Column) -> Column:
    """Share of the thresholds 0.50, 0.55, ..., 0.95 that IoU strictly
    exceeds, in integers (20 * inter > k * union for k = 10..19); 1 when
    both masks are empty, 0 when exactly one is."""
    # Evaluate inter and union once, then score them inside a lambda.
    pair = F.array(F.struct(inter.alias("i"), union.alias("u")))

    def score(p):
        hits = F.aggregate(
            F.sequence(F.lit(10), F.lit(19)), F.lit(0),
            lambda acc, k: acc + F.when(p["i"] * 20 > k * p["u"], 1).otherwise(0),
        )
        return F.when(p["u"] == 0, F.lit(1.0)).otherwise(hits / 10.0)

    return F.get(F.transform(pair, score), 0)


def logit_grid(n: int = 40, lo: float = 0.2, hi: float = 0.9) -> list[tuple[int, float, float]]:
    """(idx, probability q, logit threshold ln(q / (1 - q))) for n evenly
    spaced probabilities from lo to hi inclusive."""
    import math

    out = []
    for i in range(n):
        q = lo + (hi - lo) * i / (n - 1)
        out.append((i, q, math.log(q / (1 - q))))
    return out


def threshold_search(df: DataFrame, truth_col: str, score_col: str, grid: Sequence[tuple[int, float, float]]) -> DataFrame:
    """Mean IoU score over images for each grid threshold (pixels with
    score > t predicted), and ``best`` = 1 for the lowest index reaching the
    maximum. Each image scores the whole grid in one array expression; the
    per-threshold means are one small aggregation."""
    ts = F.array(*[F.lit(float(t)) for _, _, t in grid])
    truth = F.col(truth_col)

    def score_at(t):
        inter, union = intersection_union(truth, F.transform(F.col(score_col), lambda z: z > t))
        return iou_score(inter, union)

    scored = df.select(F.posexplode(F.transform(ts, score_at)).alias("idx", "score"))
    means = scored.groupBy("idx").agg(F.avg("score").alias("mean_score"))
    spark = df.sparkSession
    grid_df = spark.createDataFrame([(i, q, t) for i, q, t in grid], "idx int, q double, t double")
    j = grid_df.join(means, "idx", "left")
    # The grid has a fixed, small number of rows, so one window over it is cheap.
    w = Window.orderBy(F.col("mean_score").desc_nulls_last(), F.col("idx"))
    return j.select("idx", "q", "t", "mean_score", F.when(F.row_number().over(w) == 1, 1).otherwise(0).alias("best"))


def vote(scores: Sequence[Column], rule: str) -> Column:
    """Per-pixel combination of several models' score arrays (a model sets a
    pixel when its score > 0): 'mean' (mean score > 0), 'majority' (more
    than half the models) or 'unanimous' (all)."""
    n = len(scores)
    idx = F.sequence(F.lit(0), F.size(scores[0]) - 1)
    if rule == "mean":
        return F.transform(idx, lambda i: sum([F.get(s, i) for s in scores[1:]], F.get(scores[0], i)) / n > 0)
    def votes(i):
        setters = [F.when(F.get(s, i) > 0, 1).otherwise(0) for s in scores]
        return sum(setters[1:], setters[0])

    if rule == "majority":
        return F.transform(idx, lambda i: votes(i) * 2 > n)
    if rule == "unanimous":
        return F.transform(idx, lambda i: votes(i) == n)
    raise ValueError(rule)


# Geometry of the augmentation variants: target pixel (y, x) takes the
# source pixel returned here (each transform is its own inverse).
FLIPS = {
    "orig": lambda y, x, s: (y, x),
    "hflip": lambda y, x, s: (y, s - 1 - x),
    "vflip": lambda y, x, s: (s - 1 - y, x),
    "transpose": lambda y, x, s: (x, y),
}


def flip_array(px: Column, variant: str, side: int) -> Column:
    """The image moved by a variant's geometry, still row-major."""
    def src(p):
        y, x = (p / side).cast("int"), p % side
        sy, sx = FLIPS[variant](y, x, side)
        return F.get(px, sy * side + sx)

    return F.transform(positions(side * side), src)


def unflip_pixels(df: DataFrame, variant_col: str = "variant", side: int = 8) -> DataFrame:
    """Map per-variant pixel coordinates back to original coordinates."""
    v = F.col(variant_col)
    y, x = F.col("y"), F.col("x")
    oy = F.when(v == "vflip", side - 1 - y).when(v == "transpose", x).otherwise(y)
    ox = F.when(v == "hflip", side - 1 - x).when(v == "transpose", y).otherwise(x)
    return df.withColumn("y", oy.cast("int")).withColumn("x", ox.cast("int"))


def box_mean(px: Column, side: int, radius: int = 1) -> Column:
    """Mean of each pixel's in-image neighbours within ``radius`` (a box blur
    whose window shrinks at the borders)."""
    offsets = [(dy, dx) for dy in range(-radius, radius + 1) for dx in range(-radius, radius + 1)]

    def at(p):
        y, x = (p / side).cast("int"), p % side
        total, count = F.lit(0.0), F.lit(0)
        for dy, dx in offsets:
            inside = (y + dy >= 0) & (y + dy < side) & (x + dx >= 0) & (x + dx < side)
            total = total + F.when(inside, F.get(px, (y + dy) * side + x + dx)).otherwise(0.0)
            count = count + F.when(inside, 1).otherwise(0)
        return total / count

    return F.transform(positions(side * side), at)


def blocks(px: str, side: int) -> Column:
    """Each pixel's 3 x 3 block as an array, row by row, with the edge repeated outside the image."""
    def block(p: Column) -> Column:
        rows = [F.greatest(F.lit(0), F.least(F.lit(side - 1), (p / side).cast("int") + d)) for d in (-1, 0, 1)]
        columns = [F.greatest(F.lit(0), F.least(F.lit(side - 1), p % side + d)) for d in (-1, 0, 1)]
        return F.array(*[F.get(px, y * side + x) for y in rows for x in columns])

    return F.transform(positions(side * side), block)


def softmax(logits: Column) -> Column:
    m = F.array_max(logits)
    e = F.transform(logits, lambda z: F.exp(z - m))
    s = F.aggregate(e, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(e, lambda v: v / s)


def top_classes(probs: Column, k: int) -> Column:
    """Class indices of the k largest probabilities, ties to the lower index."""
    pairs = F.transform(probs, lambda p, i: F.struct((-p).alias("neg"), i.alias("idx")))
    return F.slice(F.transform(F.array_sort(pairs), lambda s: s["idx"]), 1, k)
