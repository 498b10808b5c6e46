import json
import math

import pytest

from ledgerfold.operators.repair import apply_rules, patch_cells, trim_outliers
from ledgerfold.plans import houses
from ledgerfold.sources.sinks import read_run_log
from ledgerfold.sources.tables import Tables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_features_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(houses.listing_price_features(spark, d), houses.LISTING_PRICE_FEATURES_SQL, d)


def test_rules_see_what_earlier_ones_left(spark):
    df = spark.createDataFrame([(1, 5.0, 3), (2, None, 3), (3, 1.0, 4)], "id int, a double, b int")
    got = apply_rules(df, [("a > 2", {"a": "b", "b": "null"}), ("b is null", {"a": "a + 0.5"}), ("a > 2", {"a": "0"})]).collect()
    assert [tuple(r) for r in got] == [(1, 0.0, None), (2, None, 3), (3, 1.0, 4)]


def test_single_cells_are_patched(spark):
    df = spark.createDataFrame([(1, 5.0, 3), (2, 6.0, None), (None, 7.0, 1)], "id int, a double, b int")
    patches = spark.createDataFrame(
        [(1, "a", None), (2, "b", "9"), (2, "other", "1"), (8, "a", "1"), (None, "a", "1")], "id int, column_name string, value string")
    got = {r.id: tuple(r)[1:] for r in patch_cells(df, patches, "id", ["a", "b"]).collect()}
    assert got == {1: (None, 3), 2: (6.0, 9), None: (7.0, 1)}


def test_rows_without_a_value_are_not_trimmed(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,), (9.0,)], "a double")
    assert [r.a for r in trim_outliers(df, "2 * a", 2, 10).collect()] == [1.0, 5.0, None]


def test_every_unpriced_sale_gets_a_price(spark, sf_dir):
    got = {r.id: r.price for r in houses.house_price_regression(spark, sf_dir).collect()}
    assert set(got) == {r.id for r in Tables(spark, sf_dir).house_sales.where("price is null").collect()}
    assert all(math.isfinite(p) and p > 0 for p in got.values())
    errors = json.loads(read_run_log(spark, "house_price_regression").collect()[-1].metrics)
    assert min(errors["boosted"], errors["forest"]) < errors["mean_only"]
