"""Jobs over machine metrics and alert rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.keys import text_or_null
from rivulet.functions.time import MS_PER_MINUTE, floor_ms, utc_day
from rivulet.operators.joins import latest_version_before
from rivulet.operators.latest import latest_per_key
from rivulet.operators.windows import count_windows
from rivulet.session import new_output_dir, read_table
from rivulet.streaming.ingest import stream_table
from rivulet.streaming.rules import run_rule_updates, run_with_reloads, run_with_rules

# Rank requirement for approximate percentiles: accuracy 1000 keeps the rank
# error within n / 1000.
PERCENTILE_ACCURACY = 1000
# A rule update may arrive so much later than the first metrics that it concerns.
RULE_DELAY_MS = MS_PER_MINUTE


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_rules")


def _tag(name: str) -> Column:
    return F.try_element_at(F.col("tags"), F.lit(name))


def _field(name: str) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(name))


def typed_metrics(df: DataFrame) -> DataFrame:
    """Metric rows that carry a ``type`` or ``type_id`` tag."""
    return df.where(F.map_contains_key("tags", "type") | F.map_contains_key("tags", "type_id"))


def with_tag(tags: Column, key: str, value: Column) -> Column:
    """``tags`` with entry ``key`` set to ``value`` (replacing any)."""
    return F.map_concat(F.map_filter(tags, lambda k, v: k != F.lit(key)), F.create_map(F.lit(key), value))


def current_rule_targets(rules: DataFrame) -> DataFrame:
    """Per rule type, the target of its latest version (ties to the greatest id)."""
    return latest_per_key(rules, ["rule_type"], ["updated_ms", "rule_id"], ["rule_type", "target", "rule_id"])


def metric_rule_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed metrics with a ``target_id`` tag built from the current rules."""
    rules = current_rule_targets(alert_rules(spark, data_dir)).select(
        F.col("rule_type").alias("_type"), F.col("target").alias("_target"))
    metrics = typed_metrics(metric_points(spark, data_dir)).withColumn("_type", _tag("type"))
    joined = metrics.join(rules, "_type", "left")
    target_id = F.concat(text_or_null(F.col("_target")), text_or_null(_tag("type_id")))
    return joined.select("name", "ts_ms", "fields", with_tag(F.col("tags"), "target_id", target_id).alias("tags"),
                         target_id.alias("target_id"))


def with_rules_in_effect(metrics: DataFrame, rules: DataFrame, at: Column) -> DataFrame:
    """Typed metrics with the version of their type's rule that was in effect ``at`` a time."""
    joined = latest_version_before(typed_metrics(metrics), rules, _tag("type"), at,
                                   "rule_type", "updated_ms", ["rule_id"], ["rule_id", "target"])
    target_id = F.concat(text_or_null(F.col("_version.target")), text_or_null(_tag("type_id")))
    return joined.select("name", "ts_ms", _tag("host_ip").alias("host_ip"), _tag("type").alias("type"),
                         _tag("type_id").alias("type_id"), F.col("_version.rule_id").alias("rule_id"),
                         target_id.alias("target_id"))


def metric_dynamic_rules(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each typed metric enriched with the rule version in effect at its event time.

    Metrics and rule updates are two streams; a later call with the same ``work_dir`` takes what is new in either.
    """
    work_dir = work_dir or new_output_dir(spark, "dynamic_rules")
    rules = run_rule_updates(stream_table(spark, data_dir, "alert_rules"), "rule_id", work_dir)
    return run_with_rules(stream_table(spark, data_dir, "metric_points"), "ts_ms", rules,
                          lambda metrics, known: with_rules_in_effect(metrics, known, F.col("ts_ms")), RULE_DELAY_MS, work_dir)


def rule_snapshot_refresh(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each typed metric enriched with the rules as they stood at the last whole minute at or before its event time.

    Metrics are a stream, and the whole rule table is loaded again for every minute that begins in it; a later call
    with the same ``work_dir`` takes new metrics only.
    """
    return run_with_reloads(
        stream_table(spark, data_dir, "metric_points"), "ts_ms", lambda: alert_rules(spark, data_dir), MS_PER_MINUTE,
        lambda metrics, known: with_rules_in_effect(metrics, known, floor_ms(F.col("ts_ms"), MS_PER_MINUTE)),
        work_dir or new_output_dir(spark, "rule_snapshots"))


_AS_OF_SQL = """
WITH m AS (SELECT *, row_number() OVER () AS rid FROM metric_points
           WHERE map_contains(tags, 'type') OR map_contains(tags, 'type_id')),
cand AS (SELECT m.rid, r.rule_id, r.target,
                row_number() OVER (PARTITION BY m.rid ORDER BY r.updated_ms DESC, r.rule_id DESC) AS rn
         FROM m JOIN alert_rules r ON r.rule_type = m.tags['type'] AND r.updated_ms <= {at})
SELECT m.name, m.ts_ms, m.tags['host_ip'] AS host_ip, m.tags['type'] AS type, m.tags['type_id'] AS type_id,
       c.rule_id, coalesce(c.target, 'null') || coalesce(m.tags['type_id'], 'null') AS target_id
FROM m LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c ON c.rid = m.rid
"""
METRIC_DYNAMIC_RULES_SQL = _AS_OF_SQL.format(at="m.ts_ms")
RULE_SNAPSHOT_REFRESH_SQL = _AS_OF_SQL.format(at="(m.ts_ms // 60000) * 60000")


def metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric points as JSON messages with ``usedPercent`` recomputed."""
    df = metric_points(spark, data_dir)
    used, top = _field("used"), _field("max")
    pct = F.when(used.isNotNull() & top.isNotNull() & (top != 0), used / top * F.lit(100.0))
    kept = F.map_filter(F.col("fields"), lambda k, v: (k != F.lit("usedPercent")) & v.isNotNull())
    fields = F.when(pct.isNotNull(), F.map_concat(kept, F.create_map(F.lit("usedPercent"), pct))).otherwise(kept)
    record = F.struct(F.col("name"), F.col("ts_ms").alias("timestamp"), fields.alias("fields"),
                      F.map_filter("tags", lambda k, v: v.isNotNull()).alias("tags"))
    return df.select(F.to_json(record).alias("value"))


def metric_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON messages to publish to the metrics topic."""
    return metric_messages(spark, data_dir)


def usage_points(spark: SparkSession, data_dir: str, field: str = "usedPercent") -> DataFrame:
    """Rows with a host address and the given field, as ``host_ip, ts_ms, name, value``."""
    df = metric_points(spark, data_dir)
    return (df.select(_tag("host_ip").alias("host_ip"), "ts_ms", "name", _field(field).alias("value"))
            .where(F.col("host_ip").isNotNull() & F.col("value").isNotNull()))


def count_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each full group of three consecutive ``used`` readings per host."""
    points = usage_points(spark, data_dir, "used")
    windows = count_windows(points, ["host_ip"], ["ts_ms", "name", "value"], "value", 3)
    return windows.select("host_ip", "window_no", (F.col("total") / 3).alias("avg_used"))


COUNT_WINDOW_AVG_SQL = """
WITH p AS (SELECT tags['host_ip'] AS host_ip, ts_ms, name, fields['used'] AS used FROM metric_points
           WHERE tags['host_ip'] IS NOT NULL AND fields['used'] IS NOT NULL),
n AS (SELECT *, (row_number() OVER (PARTITION BY host_ip ORDER BY ts_ms, name, used) - 1) // 3 + 1 AS window_no FROM p)
SELECT host_ip, window_no, sum(used) / 3 AS avg_used FROM n GROUP BY host_ip, window_no HAVING count(*) = 3
"""


def host_usage_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and maximum used percentage per host and minute."""
    points = usage_points(spark, data_dir)
    return (points.groupBy("host_ip", F.timestamp_millis(floor_ms(F.col("ts_ms"), MS_PER_MINUTE)).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("points"), F.avg("value").alias("avg_pct"),
                 F.max("value").alias("max_pct")))


HOST_USAGE_PER_MINUTE_SQL = """
SELECT tags['host_ip'] AS host_ip, make_timestamp((ts_ms // 60000) * 60000 * 1000) AS window_start,
       count(*) AS points, avg(fields['usedPercent']) AS avg_pct, max(fields['usedPercent']) AS max_pct
FROM metric_points WHERE tags['host_ip'] IS NOT NULL AND fields['usedPercent'] IS NOT NULL
GROUP BY tags['host_ip'], ts_ms // 60000
"""


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of used percentage per host and UTC day."""
    points = usage_points(spark, data_dir)
    pct = F.percentile_approx("value", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (points.groupBy("host_ip", utc_day(F.col("ts_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("points"), pct.alias("_p"))
            .select("host_ip", "day", "points", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99")))


def host_latest_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest used percentage per host address (the key-value store content)."""
    points = usage_points(spark, data_dir)
    latest = latest_per_key(points, ["host_ip"], ["ts_ms", "value"], ["host_ip", "ts_ms", "value"])
    return latest.select("host_ip", "ts_ms", F.col("value").alias("used_percent"))


HOST_LATEST_USAGE_SQL = """
SELECT host_ip, ts_ms, used_percent FROM (
  SELECT tags['host_ip'] AS host_ip, ts_ms, fields['usedPercent'] AS used_percent,
         row_number() OVER (PARTITION BY tags['host_ip'] ORDER BY ts_ms DESC, fields['usedPercent'] DESC) AS rn
  FROM metric_points WHERE tags['host_ip'] IS NOT NULL AND fields['usedPercent'] IS NOT NULL) WHERE rn = 1
"""
