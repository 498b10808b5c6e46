"""Web sessions: cleaning, visitor features and future-revenue labels.

JSON columns are parsed per row with declared schemas. Visitor features and
labels are single aggregations keyed by visitor; the monthly snapshot job
expands each session into the few start months whose windows contain it
(``explode(sequence(...))``), so every snapshot comes from one scan and one
shuffle on (start, visitor), with no join against a date table.

The ``*_SQL`` constants state the same results in plain SQL; the tests
compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.functions.scalars import epoch_seconds_to_ntz, safe_div
from ledgerfold.operators.quantiles import exact_quantiles
from ledgerfold.sources.sessions import CUSTOM_DIMENSIONS, device, geo, read_raw_sessions, total, visit_date, write_flat_sessions
from ledgerfold.sources.sinks import run_dir
from ledgerfold.sources.tables import Tables, table_path

SESSION_KEYS = ["full_visitor_id", "visit_id", "visit_start_time"]


def _date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


# ---------------------------------------------------------------- flattening

def session_json_flatten(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw sessions with their declared schema, write the flat table and return it."""
    raw = read_raw_sessions(spark, table_path(sf_dir, "web_sessions"))
    path = f"{run_dir(spark, 'session_json_flatten')}/sessions"
    write_flat_sessions(raw, path)
    return spark.read.parquet(path).drop("visit_month")


def _tot(name: str) -> str:
    return f"json_extract_string(totals, '$.{name}')::BIGINT"


SESSION_JSON_FLATTEN_SQL = f"""
SELECT full_visitor_id, visit_id, visit_number, visit_start_time, channel_grouping,
  strptime(date::VARCHAR, '%Y%m%d')::DATE visit_date,
  json_extract_string(device, '$.browser') device_browser,
  json_extract_string(device, '$.deviceCategory') device_category,
  json_extract(device, '$.isMobile')::BOOLEAN device_is_mobile,
  json_extract_string(geo_network, '$.continent') geo_continent,
  json_extract_string(geo_network, '$.country') geo_country,
  {_tot('hits')} totals_hits, {_tot('pageviews')} totals_pageviews, {_tot('bounces')} totals_bounces,
  {_tot('newVisits')} totals_new_visits, {_tot('timeOnSite')} totals_time_on_site,
  {_tot('transactions')} totals_transactions, {_tot('transactionRevenue')} totals_transaction_revenue,
  json_extract_string(traffic_source, '$.source') ts_source,
  json_extract_string(traffic_source, '$.medium') ts_medium,
  json_extract_string(traffic_source, '$.keyword') ts_keyword,
  json_extract_string(traffic_source, '$.referralPath') ts_referral_path,
  json_extract(traffic_source, '$.isTrueDirect')::BOOLEAN ts_is_true_direct
FROM web_sessions
"""


def explode_custom_dimensions(sessions: DataFrame) -> DataFrame:
    """One row per custom-dimension element; an empty list keeps one row with
    nulls. The list is a Python literal, which the JSON reader accepts with
    single quotes allowed."""
    dims = F.from_json("custom_dimensions", CUSTOM_DIMENSIONS, {"allowSingleQuotes": "true"})
    return sessions.select(*SESSION_KEYS, F.explode_outer(dims).alias("_d")).select(
        *SESSION_KEYS, F.col("_d.index").alias("dim_index"), F.col("_d.value").alias("dim_value")
    )


def custom_dimension_explode(spark: SparkSession, sf_dir: str) -> DataFrame:
    return explode_custom_dimensions(Tables(spark, sf_dir).web_sessions)


CUSTOM_DIMENSION_EXPLODE_SQL = """
WITH p AS (
  SELECT full_visitor_id, visit_id, visit_start_time,
    from_json(replace(custom_dimensions, '''', '"'), '[{"index": "VARCHAR", "value": "VARCHAR"}]') dims
  FROM web_sessions
)
SELECT full_visitor_id, visit_id, visit_start_time, d.index dim_index, d.value dim_value
FROM p, unnest(CASE WHEN len(dims) = 0 THEN [NULL] ELSE dims END) t(d)
"""


# ---------------------------------------------------------------- cleaning

def null_fill(sessions: DataFrame) -> DataFrame:
    """Fill missing totals by ordered rules; quality and time on site are
    inferred from whether the session bought anything."""
    raw_tx, raw_total, raw_rev = total("transactions"), total("totalTransactionRevenue"), total("transactionRevenue")
    tos = total("timeOnSite").cast("double")
    buy = (raw_tx > 0) | (raw_total > 0) | (raw_rev > 0)
    buy = F.coalesce(buy, F.lit(False))
    quality = F.coalesce(
        total("sessionQualityDim"),
        F.when(buy, 100).when(tos > 4000, 70).when(tos > 2000, 60).otherwise(1).cast("bigint"),
    )
    return sessions.select(
        *SESSION_KEYS,
        F.coalesce(total("bounces"), F.lit(0).cast("bigint")).alias("bounces"),
        F.coalesce(total("newVisits"), F.lit(0).cast("bigint")).alias("new_visits"),
        F.coalesce(total("pageviews"), F.lit(1).cast("bigint")).alias("pageviews"),
        quality.cast("bigint").alias("quality"),
        F.coalesce(tos, F.when(buy, 794.0).otherwise(93.0)).alias("time_on_site"),
        F.coalesce(raw_rev, F.lit(0).cast("bigint")).alias("revenue"),
        F.coalesce(raw_total, F.lit(0).cast("bigint")).alias("total_revenue"),
        F.coalesce(raw_tx, F.when(F.coalesce((raw_total > 0) | (raw_rev > 0), F.lit(False)), 1).otherwise(0)
                   .cast("bigint")).alias("transactions"),
    )


def session_null_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    return null_fill(Tables(spark, sf_dir).web_sessions)


SESSION_NULL_FILL_SQL = f"""
WITH t AS (
  SELECT full_visitor_id, visit_id, visit_start_time, {_tot('bounces')} b, {_tot('newVisits')} nv,
    {_tot('pageviews')} pv, {_tot('sessionQualityDim')} q, {_tot('timeOnSite')}::DOUBLE tos,
    {_tot('transactionRevenue')} rev, {_tot('totalTransactionRevenue')} trev, {_tot('transactions')} tx
  FROM web_sessions
), u AS (SELECT *, coalesce(tx > 0 OR trev > 0 OR rev > 0, false) buy FROM t)
SELECT full_visitor_id, visit_id, visit_start_time, coalesce(b, 0) bounces, coalesce(nv, 0) new_visits,
  coalesce(pv, 1) pageviews,
  coalesce(q, CASE WHEN buy THEN 100 WHEN tos > 4000 THEN 70 WHEN tos > 2000 THEN 60 ELSE 1 END)::BIGINT quality,
  coalesce(tos, CASE WHEN buy THEN 794.0 ELSE 93.0 END) time_on_site,
  coalesce(rev, 0) revenue, coalesce(trev, 0) total_revenue,
  coalesce(tx, CASE WHEN coalesce(trev > 0 OR rev > 0, false) THEN 1 ELSE 0 END)::BIGINT transactions
FROM u
"""

# Browsers counted as known ones; anything else is treated as noise.
VALID_BROWSERS = [
    "Chrome", "Firefox", "Internet Explorer", "Safari", "Edge", "Opera", "Safari (in-app)",
    "Samsung Internet", "Android Webview",
]


def category_flags(sessions: DataFrame) -> DataFrame:
    def flag(cond: Column) -> Column:
        return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0)

    return sessions.select(
        *SESSION_KEYS,
        flag(device("deviceCategory").isin("desktop", "Desktop")).alias("is_desktop"),
        flag(device("browser").isin(VALID_BROWSERS)).alias("valid_browser"),
        flag(device("browser").isin("Chrome", "chrome")).alias("is_chrome"),
        flag(geo("continent").isin("Americas", "americas")).alias("is_america"),
    )


def session_category_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return category_flags(Tables(spark, sf_dir).web_sessions)


SESSION_CATEGORY_FLAGS_SQL = """
WITH t AS (
  SELECT *, json_extract_string(device, '$.deviceCategory') dc, json_extract_string(device, '$.browser') br,
    json_extract_string(geo_network, '$.continent') ct FROM web_sessions
)
SELECT full_visitor_id, visit_id, visit_start_time,
  CASE WHEN dc IN ('desktop', 'Desktop') THEN 1 ELSE 0 END is_desktop,
  CASE WHEN br IN ('Chrome', 'Firefox', 'Internet Explorer', 'Safari', 'Edge', 'Opera', 'Safari (in-app)',
                   'Samsung Internet', 'Android Webview') THEN 1 ELSE 0 END valid_browser,
  CASE WHEN br IN ('Chrome', 'chrome') THEN 1 ELSE 0 END is_chrome,
  CASE WHEN ct IN ('Americas', 'americas') THEN 1 ELSE 0 END is_america
FROM t
"""


def volume_encode(sessions: DataFrame) -> DataFrame:
    """Sessions per calendar month and per ISO week, attached to each row.

    The counts are small group-by tables joined back on their keys, so no
    window ever holds a whole month of rows.
    """
    d = visit_date()
    rows = sessions.select(
        *SESSION_KEYS,
        (F.year(d) * 100 + F.month(d)).alias("year_month"),
        (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int").alias("iso_year_week"),
    )
    months = rows.groupBy("year_month").agg(F.count(F.lit(1)).alias("month_sessions"))
    weeks = rows.groupBy("iso_year_week").agg(F.count(F.lit(1)).alias("week_sessions"))
    return rows.join(months, "year_month").join(weeks, "iso_year_week").select(
        *SESSION_KEYS, "year_month", "month_sessions", "iso_year_week", "week_sessions"
    )


def session_volume_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    return volume_encode(Tables(spark, sf_dir).web_sessions)


SESSION_VOLUME_ENCODE_SQL = """
WITH t AS (
  SELECT full_visitor_id, visit_id, visit_start_time, strptime(date::VARCHAR, '%Y%m%d')::DATE d FROM web_sessions
), k AS (
  SELECT *, (year(d) * 100 + month(d))::INT year_month, (isoyear(d) * 100 + week(d))::INT iso_year_week FROM t
)
SELECT full_visitor_id, visit_id, visit_start_time, year_month,
  count(*) OVER (PARTITION BY year_month) month_sessions, iso_year_week,
  count(*) OVER (PARTITION BY iso_year_week) week_sessions
FROM k
"""


def visit_merge(sessions: DataFrame) -> DataFrame:
    """Visits split at midnight merged into one row per (visitor, visit id)."""
    d = visit_date()
    rows = sessions.distinct().select(
        "full_visitor_id", "visit_id", "visit_start_time", "channel_grouping", d.alias("_d"),
        F.coalesce(total("hits"), F.lit(0).cast("bigint")).alias("_hits"),
        F.coalesce(total("transactionRevenue"), F.lit(0).cast("bigint")).alias("_rev"),
    )
    return rows.groupBy("full_visitor_id", "visit_id").agg(
        F.count(F.lit(1)).alias("parts"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        F.min("visit_start_time").alias("start"),
        F.sum("_hits").cast("bigint").alias("hits"),
        F.sum("_rev").cast("bigint").alias("revenue"),
        F.min_by("channel_grouping", F.struct("visit_start_time", "channel_grouping")).alias("channel_grouping"),
    )


def visitor_visit_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    return visit_merge(Tables(spark, sf_dir).web_sessions)


VISITOR_VISIT_MERGE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM web_sessions)
SELECT full_visitor_id, visit_id, count(*) parts, min(strptime(date::VARCHAR, '%Y%m%d')::DATE) first_date,
  max(strptime(date::VARCHAR, '%Y%m%d')::DATE) last_date, min(visit_start_time) "start",
  sum(coalesce({_tot('hits')}, 0))::BIGINT hits, sum(coalesce({_tot('transactionRevenue')}, 0))::BIGINT revenue,
  arg_min(channel_grouping, (visit_start_time, channel_grouping)) channel_grouping
FROM t GROUP BY 1, 2
"""


def calendar_parts(sessions: DataFrame) -> DataFrame:
    d = visit_date()
    start = epoch_seconds_to_ntz("visit_start_time")
    return sessions.select(
        "full_visitor_id", "visit_id", d.alias("visit_date"),
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day_of_month"),
        F.weekday(d).alias("weekday"), F.weekofyear(d).alias("iso_week"),
        F.when(F.weekday(d) >= 5, 1).otherwise(0).alias("weekend"),
        F.hour(start).alias("utc_hour"), start.alias("start_ts"),
        F.datediff(d, F.to_date(start)).alias("date_gap"),
    )


def session_calendar_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return calendar_parts(Tables(spark, sf_dir).web_sessions)


SESSION_CALENDAR_PARTS_SQL = """
WITH t AS (
  SELECT full_visitor_id, visit_id, strptime(date::VARCHAR, '%Y%m%d')::DATE d,
    make_timestamp(visit_start_time * 1000000) s FROM web_sessions
)
SELECT full_visitor_id, visit_id, d visit_date, year(d)::INT "year", month(d)::INT "month", day(d)::INT day_of_month,
  (isodow(d) - 1)::INT weekday, week(d)::INT iso_week, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END weekend,
  hour(s)::INT utc_hour, s start_ts, (d - s::DATE)::INT date_gap
FROM t
"""


def time_split(sessions: DataFrame, cutoff: str = "2018-01-01") -> DataFrame:
    return sessions.select(
        *SESSION_KEYS,
        F.when(visit_date() < F.lit(cutoff).cast("date"), "train").otherwise("valid").alias("split"),
    )


def session_time_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    return time_split(Tables(spark, sf_dir).web_sessions)


SESSION_TIME_SPLIT_SQL = """
SELECT full_visitor_id, visit_id, visit_start_time,
  CASE WHEN strptime(date::VARCHAR, '%Y%m%d')::DATE < DATE '2018-01-01' THEN 'train' ELSE 'valid' END split
FROM web_sessions
"""


# ---------------------------------------------------------------- visitor windows

def window_features(sessions: DataFrame, start: str | dt.date = "2017-05-01", days: int = 168) -> DataFrame:
    """One feature row per visitor from sessions dated start .. start+days-1."""
    s = _date(start)
    e = s + dt.timedelta(days=days - 1)
    d = visit_date()
    rows = sessions.distinct().where(d.between(F.lit(s), F.lit(e))).select(
        "full_visitor_id", "visit_number", d.alias("_d"),
        total("hits").alias("_hits"), total("pageviews").alias("_pv"),
        F.coalesce(total("transactionRevenue"), F.lit(0).cast("bigint")).alias("_rev"),
    )
    in45 = F.col("_d") >= F.lit(e - dt.timedelta(days=45))
    in90 = F.col("_d") >= F.lit(e - dt.timedelta(days=90))
    agg = rows.groupBy("full_visitor_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("visit_number").alias("visit_number_max"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
        F.coalesce(F.sum("_hits"), F.lit(0)).cast("bigint").alias("hits_sum"),
        F.max("_hits").alias("hits_max"),
        F.coalesce(F.sum("_pv"), F.lit(0)).cast("bigint").alias("pageviews_sum"),
        F.avg("_pv").alias("pageviews_mean"),
        F.log1p(F.sum("_rev").cast("double")).alias("revenue_log"),
        F.when(F.count_if(in45) > 0, F.coalesce(F.sum(F.when(in45, F.col("_hits"))), F.lit(0))).cast("bigint").alias("hits_45"),
        F.when(F.count_if(in90) > 0, F.coalesce(F.sum(F.when(in90, F.col("_hits"))), F.lit(0))).cast("bigint").alias("hits_90"),
    )
    span = F.datediff("last_date", "first_date")
    return agg.select(
        "full_visitor_id", "sessions", "visit_number_max", "first_date", "last_date", "hits_sum", "hits_max",
        "pageviews_sum", "pageviews_mean", "revenue_log", span.alias("span_days"),
        F.datediff(F.lit(e), F.col("last_date")).alias("days_since_last"),
        F.when(span != 0, F.col("visit_number_max") / span).alias("visit_frequency"),
        "hits_45", "hits_90",
    )


def visitor_window_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    return window_features(Tables(spark, sf_dir).web_sessions)


VISITOR_WINDOW_FEATURES_SQL = f"""
WITH t AS (
  SELECT full_visitor_id, visit_number, strptime(date::VARCHAR, '%Y%m%d')::DATE d, {_tot('hits')} h,
    {_tot('pageviews')} pv, coalesce({_tot('transactionRevenue')}, 0) rev
  FROM (SELECT DISTINCT * FROM web_sessions)
), w AS (SELECT * FROM t WHERE d BETWEEN DATE '2017-05-01' AND DATE '2017-10-15'),
a AS (
  SELECT full_visitor_id, count(*) sessions, max(visit_number) visit_number_max, min(d) first_date, max(d) last_date,
    coalesce(sum(h), 0)::BIGINT hits_sum, max(h) hits_max, coalesce(sum(pv), 0)::BIGINT pageviews_sum,
    avg(pv) pageviews_mean, ln(1 + sum(rev)) revenue_log,
    CASE WHEN count(*) FILTER (WHERE d >= DATE '2017-08-31') > 0
      THEN coalesce(sum(h) FILTER (WHERE d >= DATE '2017-08-31'), 0) END::BIGINT hits_45,
    CASE WHEN count(*) FILTER (WHERE d >= DATE '2017-07-17') > 0
      THEN coalesce(sum(h) FILTER (WHERE d >= DATE '2017-07-17'), 0) END::BIGINT hits_90
  FROM w GROUP BY 1
)
SELECT full_visitor_id, sessions, visit_number_max, first_date, last_date, hits_sum, hits_max, pageviews_sum,
  pageviews_mean, revenue_log, (last_date - first_date)::INT span_days, (DATE '2017-10-15' - last_date)::INT days_since_last,
  CASE WHEN last_date = first_date THEN NULL ELSE visit_number_max / (last_date - first_date) END visit_frequency,
  hits_45, hits_90
FROM a
"""


def future_revenue_label(sessions: DataFrame, start: str | dt.date = "2017-05-01", days: int = 168,
                         label_from: int = 214, label_to: int = 275) -> DataFrame:
    """ln(1 + revenue) and visit count in the label window for every visitor
    of the feature window, zero when absent."""
    s = _date(start)
    fe, lf, lt = s + dt.timedelta(days=days - 1), s + dt.timedelta(days=label_from), s + dt.timedelta(days=label_to)
    d = visit_date()
    rows = sessions.distinct().where(d.between(F.lit(s), F.lit(fe)) | d.between(F.lit(lf), F.lit(lt))).select(
        "full_visitor_id", d.alias("_d"), F.coalesce(total("transactionRevenue"), F.lit(0).cast("bigint")).alias("_rev")
    )
    in_label = F.col("_d").between(F.lit(lf), F.lit(lt))
    agg = rows.groupBy("full_visitor_id").agg(
        F.count_if(F.col("_d").between(F.lit(s), F.lit(fe))).alias("_feature_rows"),
        F.log1p(F.coalesce(F.sum(F.when(in_label, F.col("_rev"))), F.lit(0)).cast("double")).alias("target"),
        F.count_if(in_label).alias("returns"),
    )
    return agg.where(F.col("_feature_rows") > 0).select("full_visitor_id", "target", "returns")


def visitor_future_revenue_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    return future_revenue_label(Tables(spark, sf_dir).web_sessions)


VISITOR_FUTURE_REVENUE_LABEL_SQL = f"""
WITH t AS (
  SELECT full_visitor_id, strptime(date::VARCHAR, '%Y%m%d')::DATE d, coalesce({_tot('transactionRevenue')}, 0) rev
  FROM (SELECT DISTINCT * FROM web_sessions)
), pop AS (SELECT DISTINCT full_visitor_id FROM t WHERE d BETWEEN DATE '2017-05-01' AND DATE '2017-10-15')
SELECT p.full_visitor_id,
  ln(1 + coalesce((SELECT sum(rev) FROM t WHERE t.full_visitor_id = p.full_visitor_id
                   AND d BETWEEN DATE '2017-12-01' AND DATE '2018-01-31'), 0)) target,
  (SELECT count(*) FROM t WHERE t.full_visitor_id = p.full_visitor_id AND d BETWEEN DATE '2017-12-01' AND DATE '2018-01-31') "returns"
FROM pop p
"""


def snapshot_starts(last_date: dt.date, first: dt.date = dt.date(2016, 8, 1), label_to: int = 275) -> list[dt.date]:
    """First days of months from ``first`` whose label window ends by ``last_date``."""
    out, cur = [], first
    while cur + dt.timedelta(days=label_to) <= last_date:
        out.append(cur)
        cur = dt.date(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
    return out


def revenue_snapshots(sessions: DataFrame, first_start: str = "2016-08-01", days: int = 168,
                      label_from: int = 214, label_to: int = 275) -> DataFrame:
    """Features and labels per (start month, visitor) for every monthly start
    whose label window is complete, in one pass.

    Each session is expanded to the start months S with S <= date <= S+days-1
    (feature window) or S+label_from <= date <= S+label_to (label window);
    candidates are generated arithmetically from the session's own date, so
    there is no join, and at most a handful of copies per session.
    """
    d = visit_date()
    last = sessions.agg(F.max(d)).first()[0]
    starts = snapshot_starts(last, _date(first_start), label_to)
    if not starts:
        return sessions.sparkSession.createDataFrame(
            [], "start_date date, full_visitor_id string, sessions bigint, hits_sum bigint, "
                "revenue_log_past double, target double")
    lo, hi = F.lit(starts[0]), F.lit(starts[-1])
    rows = sessions.distinct().select(
        "full_visitor_id", d.alias("_d"),
        F.coalesce(total("hits"), F.lit(0).cast("bigint")).alias("_hits"),
        F.coalesce(total("transactionRevenue"), F.lit(0).cast("bigint")).alias("_rev"),
    )
    first_month = F.trunc(F.date_sub("_d", label_to), "month")
    candidates = F.sequence(first_month, F.trunc("_d", "month"), F.expr("INTERVAL 1 MONTH"))
    expanded = rows.select("*", F.explode(candidates).alias("start_date")).where(
        F.col("start_date").between(lo, hi)
    )
    in_feat = F.col("_d").between(F.col("start_date"), F.date_add("start_date", days - 1))
    in_label = F.col("_d").between(F.date_add("start_date", label_from), F.date_add("start_date", label_to))
    expanded = expanded.where(in_feat | in_label)
    agg = expanded.groupBy("start_date", "full_visitor_id").agg(
        F.count_if(in_feat).alias("sessions"),
        F.coalesce(F.sum(F.when(in_feat, F.col("_hits"))), F.lit(0)).cast("bigint").alias("hits_sum"),
        F.log1p(F.coalesce(F.sum(F.when(in_feat, F.col("_rev"))), F.lit(0)).cast("double")).alias("revenue_log_past"),
        F.log1p(F.coalesce(F.sum(F.when(in_label, F.col("_rev"))), F.lit(0)).cast("double")).alias("target"),
    )
    return agg.where(F.col("sessions") > 0)


def visitor_revenue_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revenue_snapshots(Tables(spark, sf_dir).web_sessions)


VISITOR_REVENUE_SNAPSHOTS_SQL = f"""
WITH t AS (
  SELECT full_visitor_id, strptime(date::VARCHAR, '%Y%m%d')::DATE d, coalesce({_tot('hits')}, 0) h,
    coalesce({_tot('transactionRevenue')}, 0) rev
  FROM (SELECT DISTINCT * FROM web_sessions)
), s AS (
  SELECT r::DATE start_date FROM range(DATE '2016-08-01', DATE '2030-01-01', INTERVAL 1 MONTH) x(r)
  WHERE r::DATE + 275 <= (SELECT max(d) FROM t)
), j AS (
  SELECT s.start_date, t.*, d BETWEEN start_date AND start_date + 167 f, d BETWEEN start_date + 214 AND start_date + 275 l
  FROM s JOIN t ON t.d BETWEEN s.start_date AND s.start_date + 275
)
SELECT start_date, full_visitor_id, count(*) FILTER (WHERE f) sessions, coalesce(sum(h) FILTER (WHERE f), 0)::BIGINT hits_sum,
  ln(1 + coalesce(sum(rev) FILTER (WHERE f), 0)) revenue_log_past, ln(1 + coalesce(sum(rev) FILTER (WHERE l), 0)) target
FROM j GROUP BY 1, 2 HAVING count(*) FILTER (WHERE f) > 0
"""


# ---------------------------------------------------------------- reports

def repeat_summary(sessions: DataFrame) -> DataFrame:
    rows = sessions.distinct().select(
        "full_visitor_id", "visit_id", F.coalesce(total("transactionRevenue") > 0, F.lit(False)).alias("_pay")
    )
    per = rows.groupBy("full_visitor_id").agg(
        F.count(F.lit(1)).alias("_s"),
        F.count_if("_pay").alias("_ps"),
        F.count_distinct("visit_id").alias("_visits"),
        F.count_distinct(F.when(F.col("_pay"), F.col("visit_id"))).alias("_paid_visits"),
    )
    out = per.agg(
        F.sum("_s").cast("bigint").alias("sessions"),
        F.sum("_ps").cast("bigint").alias("paying_sessions"),
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("_ps") > 0).alias("paying_visitors"),
        F.count_if(F.col("_visits") >= 2).alias("returning_visitors"),
        F.count_if(F.col("_paid_visits") >= 2).alias("repeat_buyers"),
    )
    return out.select(
        "sessions", "paying_sessions", safe_div("paying_sessions", "sessions").alias("paying_session_share"),
        "visitors", "paying_visitors", safe_div("paying_visitors", "visitors").alias("paying_visitor_share"),
        "returning_visitors", safe_div("returning_visitors", "visitors").alias("returning_share"),
        "repeat_buyers",
    )


def visitor_repeat_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repeat_summary(Tables(spark, sf_dir).web_sessions)


VISITOR_REPEAT_SUMMARY_SQL = f"""
WITH t AS (
  SELECT full_visitor_id, visit_id, coalesce({_tot('transactionRevenue')} > 0, false) pay FROM (SELECT DISTINCT * FROM web_sessions)
), v AS (
  SELECT full_visitor_id, count(*) s, count(*) FILTER (WHERE pay) ps, count(DISTINCT visit_id) nv,
    count(DISTINCT visit_id) FILTER (WHERE pay) npv FROM t GROUP BY 1
)
SELECT sum(s)::BIGINT sessions, sum(ps)::BIGINT paying_sessions, sum(ps) / sum(s) paying_session_share,
  count(*) visitors, count(*) FILTER (WHERE ps > 0) paying_visitors, count(*) FILTER (WHERE ps > 0) / count(*) paying_visitor_share,
  count(*) FILTER (WHERE nv >= 2) returning_visitors, count(*) FILTER (WHERE nv >= 2) / count(*) returning_share,
  count(*) FILTER (WHERE npv >= 2) repeat_buyers
FROM v
"""

# Conversion-rate edges between tiers (open intervals: a rate equal to an
# edge stays in the lower tier).
TIER_EDGES = [0.01, 0.03, 0.05, 0.1]


def conversion_tiers(sessions: DataFrame, edges=TIER_EDGES) -> DataFrame:
    """Conversion rate per value of five session categories, bucketed into
    tiers by how many edges lie strictly below the rate."""
    conv = F.when(F.coalesce(total("transactions") >= 1, F.lit(False)), 1).otherwise(0)
    cats = {
        "channel_grouping": F.col("channel_grouping"),
        "browser": device("browser"),
        "operating_system": device("operatingSystem"),
        "continent": geo("continent"),
        "country": geo("country"),
    }
    long = sessions.select(
        conv.alias("_c"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("column_name"), v.alias("value")) for k, v in cats.items()])).alias("_p"),
    ).select("_p.column_name", "_p.value", "_c")
    agg = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("_c").cast("bigint").alias("conversions")
    )
    rate = F.col("conversions") / F.col("sessions")
    tier = sum([F.when(rate > F.lit(e), 1).otherwise(0) for e in edges[1:]], F.when(rate > F.lit(edges[0]), 1).otherwise(0))
    return agg.select("column_name", "value", "sessions", "conversions", rate.alias("rate"), tier.cast("int").alias("tier"))


def channel_conversion_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return conversion_tiers(Tables(spark, sf_dir).web_sessions)


def _tier_sql(col_name: str, expr: str) -> str:
    return (
        f"SELECT '{col_name}' column_name, {expr} value, count(*) sessions, "
        f"count(*) FILTER (WHERE {_tot('transactions')} >= 1) conversions FROM web_sessions GROUP BY 2"
    )


CHANNEL_CONVERSION_TIERS_SQL = "WITH a AS (" + " UNION ALL ".join([
    _tier_sql("channel_grouping", "channel_grouping"),
    _tier_sql("browser", "json_extract_string(device, '$.browser')"),
    _tier_sql("operating_system", "json_extract_string(device, '$.operatingSystem')"),
    _tier_sql("continent", "json_extract_string(geo_network, '$.continent')"),
    _tier_sql("country", "json_extract_string(geo_network, '$.country')"),
]) + """)
SELECT column_name, value, sessions, conversions, conversions / sessions rate,
  ((conversions / sessions > 0.01)::INT + (conversions / sessions > 0.03)::INT + (conversions / sessions > 0.05)::INT
   + (conversions / sessions > 0.1)::INT)::INT tier
FROM a
"""


# ---------------------------------------------------------------- percentile zeroing

def visitor_revenue_baseline(sessions: DataFrame) -> DataFrame:
    """Baseline revenue prediction per visitor: ln(1 + total past revenue)."""
    rows = sessions.distinct().select(
        "full_visitor_id", F.coalesce(total("transactionRevenue"), F.lit(0).cast("bigint")).alias("_rev")
    )
    return rows.groupBy("full_visitor_id").agg(F.log1p(F.sum("_rev").cast("double")).alias("prediction"))


def zero_below_percentile(preds: DataFrame, col: str = "prediction", p: float = 0.95) -> DataFrame:
    """Zero predictions strictly below their p-th percentile (exact, linear)."""
    cut = exact_quantiles(preds, col, [p])[p]
    return preds.select(
        "*",
        F.when(F.col(col) < F.lit(cut), F.lit(0.0)).otherwise(F.col(col)).alias("adjusted"),
        F.lit(cut).cast("double").alias("p95"),
    )


def visitor_zero_below_percentile(spark: SparkSession, sf_dir: str) -> DataFrame:
    preds = visitor_revenue_baseline(Tables(spark, sf_dir).web_sessions)
    return zero_below_percentile(preds, "prediction", 0.95)


VISITOR_ZERO_BELOW_PERCENTILE_SQL = f"""
WITH p AS (
  SELECT full_visitor_id, ln(1 + sum(coalesce({_tot('transactionRevenue')}, 0))) prediction
  FROM (SELECT DISTINCT * FROM web_sessions) GROUP BY 1
), q AS (SELECT quantile_cont(prediction, 0.95) p95 FROM p)
SELECT full_visitor_id, prediction, CASE WHEN prediction < q.p95 THEN 0.0 ELSE prediction END adjusted, q.p95
FROM p, q
"""
