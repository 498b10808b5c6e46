import pytest
from pyspark.sql import functions as F

from ledgerfold.operators import images as im
from ledgerfold.plans import masks
from tests.oracle import assert_matches_sql

CASES = [
    (masks.mask_coverage_classes, masks.MASK_COVERAGE_CLASSES_SQL),
    (masks.mask_run_length_encode, masks.MASK_RUN_LENGTH_ENCODE_SQL),
    (masks.mask_run_length_decode, masks.MASK_RUN_LENGTH_DECODE_SQL),
    (masks.mask_small_removal, masks.MASK_SMALL_REMOVAL_SQL),
    (masks.pixel_normalize, masks.PIXEL_NORMALIZE_SQL),
    (masks.pixel_equalize, masks.PIXEL_EQUALIZE_SQL),
    (masks.pixel_box_blur, masks.PIXEL_BOX_BLUR_SQL),
    (masks.pixel_edge_filters, masks.PIXEL_EDGE_FILTERS_SQL),
    (masks.image_size_census, masks.IMAGE_SIZE_CENSUS_SQL),
    (masks.photo_top_classes, masks.PHOTO_TOP_CLASSES_SQL),
    (masks.photo_confusion_report, masks.PHOTO_CONFUSION_REPORT_SQL),
    (masks.image_flip_augment, masks.IMAGE_FLIP_AUGMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_masks_match_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_rle_example_two_by_two(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0, 1.0, 1.0])], "vec_id bigint, px array<double>")
    row = masks.encode_masks(df, 0.0, side=2).first()
    assert row.rle == "1 2 4 1" and row.runs == 2
    back = im.decode_rle(masks.encode_masks(df, 0.0, side=2), "vec_id", "rle", 2)
    assert sorted((r.y, r.x) for r in back.collect()) == [(0, 0), (1, 0), (1, 1)]


def test_empty_mask_is_null_and_decodes_to_nothing(spark):
    df = spark.createDataFrame([(1, [0.0] * 64)], "vec_id bigint, px array<double>")
    enc = masks.encode_masks(df)
    assert enc.first().rle is None
    assert im.decode_rle(enc, "vec_id", "rle").count() == 0


def test_coverage_class_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (0.11,), (1.0,)], "c double")
    assert [r[0] for r in df.select(im.coverage_class(F.col("c"))).collect()] == [0, 1, 2, 10]


def test_iou_score_thresholds(spark):
    df = spark.createDataFrame([(1, 2), (3, 4), (0, 0), (0, 5)], "i int, u int")
    got = [r[0] for r in df.select(im.iou_score(F.col("i"), F.col("u"))).collect()]
    assert got == [0.0, 0.5, 1.0, 0.0]


def test_small_mask_boundary(spark):
    df = spark.createDataFrame([(1, "1 10"), (2, "1 5 20 6"), (3, None), (4, "")], "vec_id bigint, rle string")
    got = {r.vec_id: r for r in masks.remove_small_masks(df).collect()}
    assert got[1].rle_out is None and got[1].emptied == 1
    assert got[2].rle_out == "1 5 20 6" and got[2].emptied == 0
    assert got[3].pixels == 0 and got[3].emptied == 0


def test_vote_rules_with_two_models(spark):
    df = spark.createDataFrame([(1, [1.0, -1.0, 1.0, -1.0], [1.0, 1.0, -1.0, -1.0])], "vec_id bigint, a array<double>, b array<double>")
    maj = df.select(im.vote([F.col("a"), F.col("b")], "majority")).first()[0]
    assert maj == [True, False, False, False]


def test_flip_variants_keep_values(spark, sf_dir):
    aug = masks.image_flip_augment(spark, sf_dir)
    per = aug.groupBy("vec_id", "variant").agg(F.sort_array(F.collect_list("value")).alias("vals"))
    assert per.groupBy("vec_id").agg(F.count_distinct("vals").alias("n")).where("n > 1").count() == 0
