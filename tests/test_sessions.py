import pytest

from ledgerfold.plans import sessions
from tests.oracle import assert_matches_sql

CASES = [
    (sessions.session_json_flatten, sessions.SESSION_JSON_FLATTEN_SQL),
    (sessions.custom_dimension_explode, sessions.CUSTOM_DIMENSION_EXPLODE_SQL),
    (sessions.session_null_fill, sessions.SESSION_NULL_FILL_SQL),
    (sessions.session_category_flags, sessions.SESSION_CATEGORY_FLAGS_SQL),
    (sessions.session_volume_encode, sessions.SESSION_VOLUME_ENCODE_SQL),
    (sessions.visitor_visit_merge, sessions.VISITOR_VISIT_MERGE_SQL),
    (sessions.session_calendar_parts, sessions.SESSION_CALENDAR_PARTS_SQL),
    (sessions.session_time_split, sessions.SESSION_TIME_SPLIT_SQL),
    (sessions.visitor_window_features, sessions.VISITOR_WINDOW_FEATURES_SQL),
    (sessions.visitor_future_revenue_label, sessions.VISITOR_FUTURE_REVENUE_LABEL_SQL),
    (sessions.visitor_revenue_snapshots, sessions.VISITOR_REVENUE_SNAPSHOTS_SQL),
    (sessions.visitor_repeat_summary, sessions.VISITOR_REPEAT_SUMMARY_SQL),
    (sessions.channel_conversion_tiers, sessions.CHANNEL_CONVERSION_TIERS_SQL),
    (sessions.visitor_zero_below_percentile, sessions.VISITOR_ZERO_BELOW_PERCENTILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_sessions_match_sql(spark, request, job, sql, folder):
    d = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, d), sql, d)


def test_calendar_iso_week_edge(spark):
    df = spark.createDataFrame([("1", 1, 20160101, 1451606400)], "full_visitor_id string, visit_id bigint, date int, visit_start_time bigint")
    row = sessions.calendar_parts(df).first()
    assert row.iso_week == 53 and row.weekday == 4 and row.weekend == 0 and row.utc_hour == 0


def test_exact_quantile_matches_numpy(spark):
    import numpy as np
    from ledgerfold.operators.quantiles import exact_quantiles
    vals = [0.0] * 50 + [1.5, 2.5, 3.0, 7.0, 7.0, 9.25]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = exact_quantiles(df, "v", [0.95, 0.5, 0.0, 1.0])
    for p, v in got.items():
        assert abs(v - np.quantile(vals, p)) < 1e-12
