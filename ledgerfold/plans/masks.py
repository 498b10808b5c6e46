"""Images and segmentation masks: coverage, run-length coding, pixel
transforms, augmentation, class reports and submission files.

Images come from a table of flat vectors (``vec_id``, ``embedding``): a row
with at least side*side values is an image of that side, row-major. Masks
are the pixels above a threshold. Every per-image step is an array
expression on the image's own row (see ``operators.images``); only the
reports that are stated per pixel explode to pixel rows.

The ``*_SQL`` constants state the same results in plain SQL; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerfold.operators import images as im
from ledgerfold.sources.sinks import run_dir
from ledgerfold.sources.tables import Tables

SIDE = 8
N_CLASSES = 8
SMALL_MASK_PIXELS = 10


def image_table(spark: SparkSession, sf_dir: str, side: int = SIDE) -> DataFrame:
    """(vec_id, px) images from the vector table."""
    return im.vector_images(Tables(spark, sf_dir).embeddings, "vec_id", "embedding", side)


_IMAGES_SQL = """imgs AS (
  SELECT vec_id, CAST(embedding[1:64] AS DOUBLE[]) px FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) >= 64
), pix AS (SELECT vec_id, generate_subscripts(px, 1) - 1 i, unnest(px) v FROM imgs)"""


# ---------------------------------------------------------------- coverage

def coverage_classes(images: DataFrame, threshold: float = 0.0, side: int = SIDE) -> DataFrame:
    fg = im.count_set(im.threshold_mask("px", threshold))
    cov = fg / float(side * side)
    return images.select(
        "vec_id", fg.alias("foreground"), cov.alias("coverage"),
        F.when(fg > 0, 1).otherwise(0).alias("non_empty"), im.coverage_class(cov).alias("cov_class"),
    )


def mask_coverage_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return coverage_classes(image_table(spark, sf_dir))


MASK_COVERAGE_CLASSES_SQL = f"""
WITH {_IMAGES_SQL}
SELECT vec_id, count(*) FILTER (WHERE v > 0)::INT foreground, count(*) FILTER (WHERE v > 0) / 64.0 coverage,
  CASE WHEN count(*) FILTER (WHERE v > 0) > 0 THEN 1 ELSE 0 END non_empty,
  ceil(10 * (count(*) FILTER (WHERE v > 0) / 64.0))::INT cov_class
FROM pix GROUP BY vec_id
"""


# ---------------------------------------------------------------- run-length

def encode_masks(images: DataFrame, threshold: float = 0.0, side: int = SIDE) -> DataFrame:
    rle, runs = im.run_length(im.threshold_mask("px", threshold), side)
    return images.select("vec_id", rle.alias("rle"), runs.alias("runs"))


def mask_run_length_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    return encode_masks(image_table(spark, sf_dir))


_RUNS_SQL = """cm AS (SELECT vec_id, (i % 8) * 8 + i // 8 + 1 pos, v > {thr} s FROM pix),
runs AS (SELECT vec_id, pos, pos - row_number() OVER (PARTITION BY vec_id ORDER BY pos) g FROM cm WHERE s),
r AS (SELECT vec_id, min(pos) st, count(*) ln FROM runs GROUP BY vec_id, g)"""

MASK_RUN_LENGTH_ENCODE_SQL = f"""
WITH {_IMAGES_SQL}, {_RUNS_SQL.format(thr=0)}
SELECT imgs.vec_id, string_agg(st || ' ' || ln, ' ' ORDER BY st) rle, count(st)::INT runs
FROM imgs LEFT JOIN r USING (vec_id) GROUP BY imgs.vec_id
"""


def mask_run_length_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    return im.decode_rle(mask_run_length_encode(spark, sf_dir), "vec_id", "rle", SIDE)


MASK_RUN_LENGTH_DECODE_SQL = f"""
WITH {_IMAGES_SQL}
SELECT vec_id, (i // 8)::INT y, (i % 8)::INT x FROM pix WHERE v > 0
"""


def remove_small_masks(masks: DataFrame, rle_col: str = "rle", min_pixels: int = SMALL_MASK_PIXELS) -> DataFrame:
    """Empty every mask with ``min_pixels`` or fewer pixels."""
    pixels = im.rle_pixel_count(F.col(rle_col))
    return masks.select(
        "vec_id", pixels.alias("pixels"),
        F.when(pixels > min_pixels, F.col(rle_col)).alias("rle_out"),
        F.when((pixels > 0) & (pixels <= min_pixels), 1).otherwise(0).alias("emptied"),
    )


def mask_small_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Masks without the tiny ones, also written as a submission file of id and run lengths."""
    kept = remove_small_masks(mask_run_length_encode(spark, sf_dir))
    write_mask_submission(kept, f"{run_dir(spark, 'mask_small_removal')}/submission")
    return kept


MASK_SMALL_REMOVAL_SQL = f"""
WITH enc AS ({MASK_RUN_LENGTH_ENCODE_SQL}),
p AS (
  SELECT vec_id, rle, coalesce(list_sum(list_transform(
    list_filter(generate_series(1, len(string_split(rle, ' ')) - 1), lambda k: k % 2 = 1),
    lambda k: string_split(rle, ' ')[k + 1]::INT)), 0)::INT pixels FROM enc
)
SELECT vec_id, pixels, CASE WHEN pixels > 10 THEN rle END rle_out, CASE WHEN pixels > 0 AND pixels <= 10 THEN 1 ELSE 0 END emptied FROM p
"""


def write_mask_submission(masks: DataFrame, path: str, id_col: str = "vec_id", rle_col: str = "rle_out") -> None:
    """Submission CSV of id and run-length mask, empty masks as empty text."""
    masks.select(F.col(id_col).alias("id"), F.coalesce(F.col(rle_col), F.lit("")).alias("rle_mask")).write.mode(
        "overwrite"
    ).option("header", True).option("emptyValue", "").csv(path)


# ---------------------------------------------------------------- pixel transforms

def normalized_pixels(images: DataFrame, side: int = SIDE) -> DataFrame:
    lo, hi = F.array_min("px"), F.array_max("px")
    unit = F.transform("px", lambda v: F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo)))
    signed = F.transform(unit, lambda u: 2 * u - 1)
    return im.to_pixels(images, "vec_id", {"unit": unit, "signed": signed}, side)


def pixel_normalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    return normalized_pixels(image_table(spark, sf_dir))


PIXEL_NORMALIZE_SQL = f"""
WITH {_IMAGES_SQL},
b AS (SELECT vec_id, min(v) lo, max(v) hi FROM pix GROUP BY 1),
u AS (SELECT pix.*, CASE WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo) END unit FROM pix JOIN b USING (vec_id))
SELECT vec_id, (i // 8)::INT y, (i % 8)::INT x, unit, 2 * unit - 1 signed FROM u
"""


def equalized_pixels(images: DataFrame, dark_share: float = 0.05, side: int = SIDE) -> DataFrame:
    """Histogram equalisation (share of the image's pixels at or below each
    value) and a mark for the darkest pixels (at or below the image's
    ``dark_share`` quantile). A window per image ranks its own pixels."""
    pixels = im.to_pixels(images, "vec_id", {"v": F.col("px")}, side)
    p5 = images.select("vec_id", F.explode("px").alias("_v")).groupBy("vec_id").agg(
        F.percentile("_v", dark_share).alias("_p5")
    )
    w = Window.partitionBy("vec_id").orderBy("v")
    return pixels.join(p5, "vec_id").select(
        "vec_id", "y", "x", F.cume_dist().over(w).alias("eq"),
        F.when(F.col("v") <= F.col("_p5"), 1).otherwise(0).alias("dark"),
    )


def pixel_equalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    return equalized_pixels(image_table(spark, sf_dir))


PIXEL_EQUALIZE_SQL = f"""
WITH {_IMAGES_SQL},
q AS (SELECT vec_id, quantile_cont(v, 0.05) p5 FROM pix GROUP BY 1)
SELECT vec_id, (i // 8)::INT y, (i % 8)::INT x, cume_dist() OVER (PARTITION BY vec_id ORDER BY v) eq,
  CASE WHEN v <= p5 THEN 1 ELSE 0 END dark
FROM pix JOIN q USING (vec_id)
"""


def blurred_pixels(images: DataFrame, side: int = SIDE) -> DataFrame:
    """0..255 scaling, 3x3 box blur (border windows shrink) and the local
    contrast image 4*img - 4*blur + 128 (not clipped)."""
    lo, hi = F.array_min("px"), F.array_max("px")
    scaled = F.transform("px", lambda v: F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo)) * 255.0)
    staged = images.select("vec_id", scaled.alias("_s"))
    blur = im.box_mean(F.col("_s"), side)
    contrast = F.zip_with("_s", blur, lambda s, b: 4 * s - 4 * b + 128)
    return im.to_pixels(staged, "vec_id", {"scaled": F.col("_s"), "blur": blur, "contrast": contrast}, side)


def pixel_box_blur(spark: SparkSession, sf_dir: str) -> DataFrame:
    return blurred_pixels(image_table(spark, sf_dir))


PIXEL_BOX_BLUR_SQL = f"""
WITH {_IMAGES_SQL},
b AS (SELECT vec_id, min(v) lo, max(v) hi FROM pix GROUP BY 1),
s AS (SELECT vec_id, i // 8 y, i % 8 x, CASE WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo) END * 255.0 sc FROM pix JOIN b USING (vec_id)),
bl AS (
  SELECT a.vec_id, a.y, a.x, any_value(a.sc) sc, avg(n.sc) blur
  FROM s a JOIN s n ON n.vec_id = a.vec_id AND abs(n.y - a.y) <= 1 AND abs(n.x - a.x) <= 1
  GROUP BY a.vec_id, a.y, a.x
)
SELECT vec_id, y::INT y, x::INT x, sc scaled, blur, 4 * sc - 4 * blur + 128 contrast FROM bl
"""


def edge_filtered_pixels(images: DataFrame, side: int = SIDE) -> DataFrame:
    """Gaussian and median smoothing and Sobel and Roberts edges of the unit pixel values.
    Outside the image the nearest pixel inside counts, so borders make no edges of their own."""
    lo, hi = F.array_min("px"), F.array_max("px")
    unit = images.select("vec_id", F.transform("px", lambda v: F.when(hi == lo, F.lit(0.0)).otherwise((v - lo) / (hi - lo))).alias("_u"))
    # One row for each pixel with its 3 x 3 block, top row first.
    pixels = im.to_pixels(unit, "vec_id", {"b": im.blocks("_u", side)}, side)
    b = [F.get("b", F.lit(i)) for i in range(9)]
    gaussian = (b[0] + 2 * b[1] + b[2] + 2 * b[3] + 4 * b[4] + 2 * b[5] + b[6] + 2 * b[7] + b[8]) / 16
    across = ((b[2] + 2 * b[5] + b[8]) - (b[0] + 2 * b[3] + b[6])) / 4
    down = ((b[6] + 2 * b[7] + b[8]) - (b[0] + 2 * b[1] + b[2])) / 4
    falling, rising = b[4] - b[8], b[5] - b[7]
    return pixels.select(
        "vec_id", "y", "x", gaussian.alias("gaussian"), F.get(F.array_sort("b"), F.lit(4)).alias("median"),
        F.sqrt((across * across + down * down) / 2).alias("sobel"), F.sqrt((falling * falling + rising * rising) / 2).alias("roberts"))


def pixel_edge_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return edge_filtered_pixels(image_table(spark, sf_dir))


PIXEL_EDGE_FILTERS_SQL = f"""
WITH {_IMAGES_SQL},
l AS (SELECT vec_id, min(v) lo, max(v) hi FROM pix GROUP BY 1),
u AS (SELECT vec_id, i // 8 y, i % 8 x, CASE WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo) END v FROM pix JOIN l USING (vec_id)),
o AS (SELECT a.range - 1 dy, b.range - 1 dx FROM range(3) a, range(3) b),
n AS (
  SELECT p.vec_id, p.y, p.x, dy, dx, q.v FROM u p, o
  JOIN u q ON q.vec_id = p.vec_id AND q.y = greatest(0, least(7, p.y + dy)) AND q.x = greatest(0, least(7, p.x + dx))
),
g AS (
  SELECT vec_id, y, x, sum(v * (2 - abs(dy)) * (2 - abs(dx))) / 16 gaussian, median(v) median,
    sum(v * dx * (2 - abs(dy))) / 4 gx, sum(v * dy * (2 - abs(dx))) / 4 gy,
    sum(CASE WHEN dy = 0 AND dx = 0 THEN v WHEN dy = 1 AND dx = 1 THEN -v ELSE 0 END) a,
    sum(CASE WHEN dy = 0 AND dx = 1 THEN v WHEN dy = 1 AND dx = 0 THEN -v ELSE 0 END) b
  FROM n GROUP BY 1, 2, 3
)
SELECT vec_id, y::INT y, x::INT x, gaussian, median, sqrt((gx * gx + gy * gy) / 2) sobel, sqrt((a * a + b * b) / 2) roberts FROM g
"""


# ---------------------------------------------------------------- census

def size_census(vectors: DataFrame, width: int = SIDE) -> DataFrame:
    """Images counted by (width, height); a vector of n values is an image of
    the given width and floor(n / width) rows."""
    rows = vectors.where(F.col("embedding").isNotNull()).select(
        "vec_id", F.lit(width).alias("width"), (F.size("embedding") / width).cast("int").alias("height")
    )
    return rows.groupBy("width", "height").agg(
        F.count(F.lit(1)).alias("images"), F.min("vec_id").alias("min_vec_id"), F.max("vec_id").alias("max_vec_id")
    )


def image_size_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    return size_census(Tables(spark, sf_dir).embeddings)


IMAGE_SIZE_CENSUS_SQL = """
SELECT 8 width, (len(embedding) // 8)::INT height, count(*) images, min(vec_id) min_vec_id, max(vec_id) max_vec_id
FROM embeddings WHERE embedding IS NOT NULL GROUP BY 2
"""


# ---------------------------------------------------------------- classes

def class_probabilities(vectors: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Softmax over the first ``n_classes`` logits, arg-max and top five."""
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") >= n_classes))
    probs = im.softmax(F.slice("embedding", 1, n_classes).cast("array<double>"))
    staged = rows.select("vec_id", "label", probs.alias("probs"))
    return staged.select(
        "vec_id", "label", "probs",
        F.get(im.top_classes(F.col("probs"), 1), 0).alias("top1"), im.top_classes(F.col("probs"), 5).alias("top5"),
    )


def photo_top_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class probabilities of every photo, also written as a CSV file with six decimals."""
    classes = class_probabilities(Tables(spark, sf_dir).embeddings).drop("label")
    write_class_probabilities(classes, f"{run_dir(spark, 'photo_top_classes')}/predictions")
    return classes


PHOTO_TOP_CLASSES_SQL = """
WITH r AS (SELECT vec_id, CAST(embedding[1:8] AS DOUBLE[]) z FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) >= 8),
p AS (SELECT vec_id, list_transform(z, lambda v: exp(v - list_max(z)) / list_sum(list_transform(z, lambda w: exp(w - list_max(z))))) probs FROM r),
o AS (SELECT vec_id, probs, list_transform(list_sort(list_transform(probs, lambda v, i: [-v, i - 1])), lambda s: s[2]::INT) ord FROM p)
SELECT vec_id, probs, ord[1] top1, ord[1:5] top5 FROM o
"""


def write_class_probabilities(df: DataFrame, path: str, decimals: int = 6, n_classes: int = N_CLASSES) -> None:
    """CSV of id and each class probability at fixed precision."""
    fmt = f"%.{decimals}f"
    cols = [F.format_string(fmt, F.get("probs", i)).alias(f"p{i}") for i in range(n_classes)]
    df.select(F.col("vec_id").alias("id"), *cols).write.mode("overwrite").option("header", True).csv(path)


def confusion_report(scored: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Counts of (true class, arg-max class) and the mean multi-class log
    loss over all rows, repeated on every row."""
    rows = scored.where(F.col("label").isNotNull()).select(
        F.pmod(F.col("label"), F.lit(n_classes)).cast("int").alias("true_class"),
        F.col("top1").cast("int").alias("pred_class"),
        F.col("probs"),
    )
    ll = -F.log(F.greatest(F.element_at("probs", F.col("true_class") + 1), F.lit(1e-15)))
    loss = rows.agg(F.avg(ll)).first()[0]
    counts = rows.groupBy("true_class", "pred_class").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("log_loss", F.lit(loss).cast("double"))


def photo_confusion_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return confusion_report(class_probabilities(Tables(spark, sf_dir).embeddings))


PHOTO_CONFUSION_REPORT_SQL = f"""
WITH t AS ({PHOTO_TOP_CLASSES_SQL}),
j AS (SELECT t.*, (e.label % 8)::INT tc FROM t JOIN embeddings e USING (vec_id) WHERE e.label IS NOT NULL)
SELECT tc true_class, top1 pred_class, count(*) "count",
  (SELECT avg(-ln(greatest(probs[tc + 1], 1e-15))) FROM j) log_loss
FROM j GROUP BY 1, 2
"""


# ---------------------------------------------------------------- augmentation

VARIANTS = ["orig", "hflip", "vflip", "transpose"]


def flip_augment(images: DataFrame, threshold: float = 0.0, side: int = SIDE, variants=VARIANTS) -> DataFrame:
    """Flipped and transposed copies of each image with its mask, both moved
    by the same geometry; one row per image, variant and target pixel."""
    per_variant = images.select(
        "vec_id",
        F.explode(F.array(*[F.struct(F.lit(v).alias("variant"), im.flip_array(F.col("px"), v, side).alias("img"))
                            for v in variants])).alias("_v"),
    ).select("vec_id", "_v.variant", "_v.img")
    pixels = per_variant.select("vec_id", "variant", F.posexplode("img").alias("_i", "value"))
    return pixels.select(
        "vec_id", "variant", (F.col("_i") / side).cast("int").alias("y"), (F.col("_i") % side).cast("int").alias("x"),
        "value", F.when(F.col("value") > threshold, 1).otherwise(0).alias("mask"),
    )


def image_flip_augment(spark: SparkSession, sf_dir: str) -> DataFrame:
    return flip_augment(image_table(spark, sf_dir))


IMAGE_FLIP_AUGMENT_SQL = f"""
WITH {_IMAGES_SQL},
p AS (SELECT vec_id, i // 8 y, i % 8 x, v FROM pix),
vv AS (
  SELECT vec_id, 'orig' variant, y, x, v FROM p
  UNION ALL SELECT vec_id, 'hflip', y, 7 - x, v FROM p
  UNION ALL SELECT vec_id, 'vflip', 7 - y, x, v FROM p
  UNION ALL SELECT vec_id, 'transpose', x, y, v FROM p
)
SELECT vec_id, variant, y::INT y, x::INT x, v "value", CASE WHEN v > 0 THEN 1 ELSE 0 END mask FROM vv
"""


def average_variants(preds: DataFrame, side: int = SIDE) -> DataFrame:
    """Undo each variant's flip on per-pixel predictions (vec_id, variant, y,
    x, pred) and average them per original pixel."""
    back = im.unflip_pixels(preds, "variant", side)
    return back.groupBy("vec_id", "y", "x").agg(F.avg("pred").alias("mean_pred"))


# ---------------------------------------------------------------- segmentation scoring

def iou_report(pairs: DataFrame, truth_col: str = "truth", pred_col: str = "pred") -> DataFrame:
    """Intersection, union and IoU score per image from boolean mask arrays."""
    inter, uni = im.intersection_union(F.col(truth_col), F.col(pred_col))
    return pairs.select("vec_id", inter.alias("inter"), uni.alias("uni")).select(
        "vec_id", "inter", "uni", im.iou_score(F.col("inter"), F.col("uni")).alias("score")
    )


def vote_report(models: DataFrame, score_cols: list[str], side: int = SIDE) -> DataFrame:
    """Pixels set by the mean, majority and unanimous rules, and the majority
    mask as run-length text."""
    scores = [F.col(c) for c in score_cols]
    majority = im.vote(scores, "majority")
    rle, _ = im.run_length(majority, side)
    return models.select(
        "vec_id",
        im.count_set(im.vote(scores, "mean")).alias("mean_pixels"),
        im.count_set(majority).alias("majority_pixels"),
        im.count_set(im.vote(scores, "unanimous")).alias("unanimous_pixels"),
        rle.alias("majority_rle"),
    )


def mask_submission(fold_logits: DataFrame, truth_col: str, logit_cols: list[str], side: int = SIDE,
                    min_pixels: int = SMALL_MASK_PIXELS) -> tuple[DataFrame, DataFrame]:
    """Average fold logit maps per pixel, choose the best grid threshold on
    the averaged maps, empty masks of ``min_pixels`` or fewer pixels and
    run-length encode. Returns (submission rows, grid search table)."""
    n = len(logit_cols)
    mean = F.transform(F.col(logit_cols[0]), lambda z, i: sum([F.get(F.col(c), i) for c in logit_cols[1:]], z) / n)
    averaged = fold_logits.select("vec_id", F.col(truth_col).alias("_truth"), mean.alias("_mean"))
    search = im.threshold_search(averaged, "_truth", "_mean", im.logit_grid())
    t = search.where(F.col("best") == 1).first()["t"]
    pred = F.transform("_mean", lambda z: z > F.lit(t))
    rle, _ = im.run_length(pred, side)
    rows = averaged.select("vec_id", im.count_set(pred).alias("_n"), rle.alias("_rle"))
    kept = F.col("_n") > min_pixels
    sub = rows.select(
        "vec_id", F.when(kept, F.col("_n")).otherwise(0).alias("pixels"), F.when(kept, F.col("_rle")).alias("rle_mask"),
        F.lit(t).cast("double").alias("t"),
    )
    return sub, search


def overlap_metrics(pairs: DataFrame, truth_col: str = "truth", prob_col: str = "prob", smooth: float = 1.0,
                    pos_weight: float = 1.0, alpha: float = 0.25, gamma: float = 2.0, eps: float = 1e-7) -> DataFrame:
    """Per image: Dice and smoothed Jaccard of predicted probabilities
    against the truth mask, mean weighted binary cross-entropy and mean
    focal loss, each an array aggregate over the image's own row."""
    t = F.transform(truth_col, lambda b: F.when(b, 1.0).otherwise(0.0))
    staged = pairs.select("vec_id", t.alias("_t"), F.transform(prob_col, lambda p: F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))).alias("_p"))
    z = F.arrays_zip(F.col("_t").alias("t"), F.col("_p").alias("p"))

    def total(expr):
        return F.aggregate(z, F.lit(0.0), lambda acc, e: acc + expr(e["t"], e["p"]))

    inter = total(lambda a, b: a * b)
    st = total(lambda a, b: a)
    sp = total(lambda a, b: b)
    n = F.size("_t")
    bce = total(lambda a, b: -(F.lit(pos_weight) * a * F.log(b) + (1 - a) * F.log(1 - b))) / n
    focal = total(lambda a, b: -(F.lit(alpha) * a * F.pow(1 - b, gamma) * F.log(b)
                                 + F.lit(1 - alpha) * (1 - a) * F.pow(b, gamma) * F.log(1 - b))) / n
    return staged.select(
        "vec_id",
        ((2 * inter + smooth) / (st + sp + smooth)).alias("dice"),
        ((inter + smooth) / (st + sp - inter + smooth)).alias("jaccard"),
        bce.alias("weighted_bce"), focal.alias("focal_loss"),
    )


def lovasz_scores(pixels: DataFrame, id_col: str = "vec_id", truth_col: str = "truth", logit_col: str = "logit") -> DataFrame:
    """Lovász hinge per image: hinge errors 1 - logit * sign sorted in
    decreasing order, weighted by the increments of the Jaccard loss along
    that order, after ELU + 1 (a smooth, positive version of the hinge).

    Input is pixel rows (id, truth 0/1, logit); the running sums need one
    window per image, bounded by the image's pixel count.
    """
    from pyspark.sql import Window

    t = F.col(truth_col).cast("double")
    err = F.lit(1.0) - F.col(logit_col) * (2 * t - 1)
    rows = pixels.select(F.col(id_col), t.alias("_t"), err.alias("_e"))
    gts = F.sum("_t").over(Window.partitionBy(id_col))
    order = Window.partitionBy(id_col).orderBy(F.col("_e").desc(), F.col("_t").desc())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    cum_t = F.sum("_t").over(upto)
    cum_f = F.sum(1 - F.col("_t")).over(upto)
    staged = rows.select(F.col(id_col), "_e", "_t", gts.alias("_g"), cum_t.alias("_ct"), cum_f.alias("_cf"),
                         F.row_number().over(order).alias("_k"))
    jac = F.lit(1.0) - (F.col("_g") - F.col("_ct")) / (F.col("_g") + F.col("_cf"))
    prev = F.lag(jac, 1, 0.0).over(Window.partitionBy(id_col).orderBy("_k"))
    elu1 = F.when(F.col("_e") > 0, F.col("_e") + 1).otherwise(F.exp(F.col("_e")))
    return staged.select(F.col(id_col), (elu1 * (jac - prev)).alias("_w")).groupBy(id_col).agg(
        F.sum("_w").alias("lovasz")
    )
