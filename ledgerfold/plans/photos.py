"""Photo annotations: keypoint crop boxes, keypoint bucket coding,
multi-label folding of region annotations, and image reframing.

Inputs are tables of annotation rows, not image files:
keypoints ``(photo_id, point, x, y, width, height)``, region annotations
``(photo_id, label, points)`` with points as JSON ``[[x, y], ...]``, and
images as flat row-major arrays. All work is per-photo aggregation or
per-row array expressions; the dataset-wide median size used for zoom is an
exact distributed quantile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerfold.operators.images import positions
from ledgerfold.operators.quantiles import exact_quantiles


def keypoint_boxes(points: DataFrame, scale: float = 2.0) -> DataFrame:
    """Per photo with three keypoints: centroid, mean and longest side of
    the keypoint triangle, zoom = mean side / dataset median, and a square
    crop box of side ``scale`` times the mean side around the centroid,
    clipped to the photo."""
    per = points.groupBy("photo_id").agg(
        F.sort_array(F.collect_list(F.struct("point", "x", "y"))).alias("_pts"),
        F.max("width").alias("width"), F.max("height").alias("height"),
    ).where(F.size("_pts") == 3)

    def side(i, j):
        p, q = F.col("_pts")[i], F.col("_pts")[j]
        return F.hypot(p["x"] - q["x"], p["y"] - q["y"])

    s01, s12, s02 = side(0, 1), side(1, 2), side(0, 2)
    j = per.select(
        "photo_id", F.lit(3).alias("points"),
        ((F.col("_pts")[0]["x"] + F.col("_pts")[1]["x"] + F.col("_pts")[2]["x"]) / 3.0).alias("cx"),
        ((F.col("_pts")[0]["y"] + F.col("_pts")[1]["y"] + F.col("_pts")[2]["y"]) / 3.0).alias("cy"),
        ((s01 + s12 + s02) / 3.0).alias("mean_side"), F.greatest(s01, s12, s02).alias("longest_side"),
        "width", "height",
    )
    median = exact_quantiles(j, "mean_side", [0.5])[0.5]
    half = F.col("mean_side") * F.lit(scale / 2.0)
    zoom = F.col("mean_side") / F.lit(median) if median else F.lit(None).cast("double")
    return j.select(
        "photo_id", "points", "cx", "cy", "mean_side", "longest_side", zoom.alias("zoom"),
        F.greatest(F.col("cx") - half, F.lit(0.0)).alias("x0"),
        F.greatest(F.col("cy") - half, F.lit(0.0)).alias("y0"),
        F.least(F.col("cx") + half, F.col("width").cast("double")).alias("x1"),
        F.least(F.col("cy") + half, F.col("height").cast("double")).alias("y1"),
    )


def encode_keypoints(points: DataFrame, model_size: int = 224, buckets: int = 16) -> DataFrame:
    """Rescale keypoints from photo pixels to a ``model_size`` frame, bucket
    each coordinate into ``buckets`` classes, and decode the bucket centre
    back to photo pixels."""
    step = model_size / buckets
    mx = F.col("x") * F.lit(float(model_size)) / F.col("width")
    my = F.col("y") * F.lit(float(model_size)) / F.col("height")

    def bucket(v):
        return F.least(F.greatest(F.floor(v / F.lit(step)), F.lit(0)), F.lit(buckets - 1)).cast("int")

    bx, by = bucket(mx), bucket(my)
    return points.select(
        "photo_id", "point", "x", "y", mx.alias("model_x"), my.alias("model_y"), bx.alias("bucket_x"),
        by.alias("bucket_y"),
        ((bx + 0.5) * F.lit(step) * F.col("width") / F.lit(float(model_size))).alias("decoded_x"),
        ((by + 0.5) * F.lit(step) * F.col("height") / F.lit(float(model_size))).alias("decoded_y"),
    )


POINTS = ArrayType(ArrayType(DoubleType()))


def fold_annotations(regions: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """One multi-label row per photo from per-region rows: the sorted labels,
    a 0/1 column per label, the region count and the bounding box of all
    region points. ``labels`` fixes the label columns (else the observed
    labels, a small set)."""
    pts = regions.select("photo_id", "label", F.explode(F.from_json("points", POINTS)).alias("_p"))
    box = pts.groupBy("photo_id").agg(
        F.min(F.col("_p")[0]).alias("x_min"), F.max(F.col("_p")[0]).alias("x_max"),
        F.min(F.col("_p")[1]).alias("y_min"), F.max(F.col("_p")[1]).alias("y_max"),
    )
    if labels is None:
        labels = sorted(r[0] for r in regions.select("label").distinct().collect() if r[0] is not None)
    per = regions.groupBy("photo_id").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        *[F.max(F.when(F.col("label") == lab, 1).otherwise(0)).alias(f"has_{lab}") for lab in labels],
    )
    return per.join(box, "photo_id", "left")


def reframe(images: DataFrame, boxes: DataFrame, side: int, out_size: int) -> DataFrame:
    """Crop each image to its box, zero-pad outside the image and resize to
    ``out_size`` x ``out_size`` by nearest neighbour; one row per image with
    the new flat array."""
    j = images.join(boxes, "vec_id")
    w = F.col("x1") - F.col("x0")
    h = F.col("y1") - F.col("y0")

    def sample(p):
        oy, ox = (p / out_size).cast("int"), p % out_size
        sy = F.floor(F.col("y0") + (oy + 0.5) * h / F.lit(out_size)).cast("int")
        sx = F.floor(F.col("x0") + (ox + 0.5) * w / F.lit(out_size)).cast("int")
        inside = (sy >= 0) & (sy < side) & (sx >= 0) & (sx < side)
        return F.when(inside, F.get(F.col("px"), sy * side + sx)).otherwise(F.lit(0.0))

    return j.select("vec_id", F.transform(positions(out_size * out_size), sample).alias("pixels"))
