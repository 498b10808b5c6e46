import numpy as np
from pyspark.sql import functions as F

from ledgerfold.operators import neighbors
from ledgerfold.operators.neighbors import knn
from ledgerfold.plans import default_models as M
from tests.oracle import assert_matches_sql


def test_knn_matches_brute_force(spark, sf_dir):
    assert_matches_sql(M.applicant_knn_target(spark, sf_dir), M.APPLICANT_KNN_TARGET_SQL, sf_dir)


def test_knn_odd_rows(spark, odd_dir):
    assert_matches_sql(M.applicant_knn_target(spark, odd_dir), M.APPLICANT_KNN_TARGET_SQL, odd_dir)


def test_knn_with_duplicates_and_ties(spark):
    rng = np.random.default_rng(3)
    ref_rows = [(i, float(x), float(y), float(i % 2)) for i, (x, y) in enumerate(rng.normal(size=(200, 2)))]
    # A heavily repeated point and exact ties.
    ref_rows += [(1000 + i, 0.5, 0.5, 1.0) for i in range(50)]
    ref = spark.createDataFrame(ref_rows, "id long, a double, b double, t double")
    qs = [(9000 + i, float(x), float(y)) for i, (x, y) in enumerate(rng.normal(size=(40, 2)))] + [(9999, 0.5, 0.5)]
    q = spark.createDataFrame(qs, "id long, a double, b double")
    got = {r.id: [(round(n.dist, 12), n.id) for n in r.neighbors] for r in knn(ref, q, "id", ["a", "b"], 5, "t").collect()}
    pts = np.array([(r[1], r[2]) for r in ref_rows])
    ids = np.array([r[0] for r in ref_rows])
    for qid, x, y in qs:
        d = np.sqrt(((pts - np.array([x, y])) ** 2).sum(axis=1))
        order = sorted(zip(np.round(d, 12), ids))[:5]
        assert got[qid] == [(a, int(b)) for a, b in order]


def test_smote_balances_and_interpolates(spark, sf_dir):
    s = M.applicant_smote(spark, sf_dir)
    apps = spark.read.parquet(sf_dir + "/applicants.parquet").where(
        "target IS NOT NULL AND ext_source_2 IS NOT NULL AND amt_credit IS NOT NULL AND days_birth IS NOT NULL")
    n = {r.target: r["count"] for r in apps.groupBy("target").count().collect()}
    assert s.count() == n[0] - n[1]
    src = apps.select("sk_id_curr", *M.KNN_COLUMNS)
    j = s.alias("s").join(src.alias("a"), F.col("s.sk_id_curr") == F.col("a.sk_id_curr")).join(
        src.alias("b"), F.col("s.neighbour_id") == F.col("b.sk_id_curr"))
    for c in M.KNN_COLUMNS:
        lo = F.least(F.col(f"a.{c}"), F.col(f"b.{c}")) - 1e-6
        hi = F.greatest(F.col(f"a.{c}"), F.col(f"b.{c}")) + 1e-6
        assert j.where(~F.col(f"s.{c}").between(lo, hi)).count() == 0


def test_knn_over_many_cells_with_far_points(spark, monkeypatch):
    """A few points far from all others, crowded ones and small cells give the same neighbours as comparing all pairs."""
    monkeypatch.setattr(neighbors, "CELL_POINTS", 60)
    monkeypatch.setattr(neighbors, "GROUP_QUERIES", 100)
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(scale=0.01, size=(900, 2)), rng.normal(scale=1000, size=(20, 2)), np.round(rng.normal(size=(300, 2)))])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(points)], "id long, a double, b double")
    found = {r.id: [n.dist for n in r.neighbors] for r in knn(df, df, "id", ["a", "b"], 4, exclude_self=True).collect()}
    dist = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    np.fill_diagonal(dist, np.inf)
    assert len(found) == len(points)
    for i, row in enumerate(np.sort(dist, axis=1)[:, :4]):
        assert np.allclose(found[i], row)


def test_far_queries_are_not_compared_with_all_points():
    """Cells bound the points that any query meets, wherever the points crowd."""
    points = np.random.default_rng(1).lognormal(sigma=3, size=(20_000, 2))
    cells = neighbors.split_cells(points, 100)
    assert np.bincount(cells.own(points)).max() <= 100
