"""Jobs over the visit stream (``page_visits``).

Every job reads the whole table; the streaming forms live in
:mod:`rivulet.streaming.jobs` and give the same final results.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.keys import visit_key
from rivulet.functions.time import MS_PER_HOUR, MS_PER_MINUTE, instant, utc8_day_key, utc8_wall_time, utc_day
from rivulet.operators.aggregates import approx_distinct_count, distinct_count, top_k_per_group
from rivulet.operators.dedup import first_per_key
from rivulet.operators.sequence import Running, ordered_scan
from rivulet.operators.sessions import assign_sessions
from rivulet.operators.windows import flag_late, window_start
from rivulet.session import new_output_dir, read_table, store
from rivulet.streaming.dedup import run_dedup_ttl
from rivulet.streaming.ingest import stream_table, table_source
from rivulet.streaming.jobs import run_user_groups, run_visit_history

VISIT_COLUMNS = ["visit_id", "visit_date", "page_id", "user_id", "url", "app_id",
                 "event_ms", "arrival_ms", "dwell_ms"]
# Order that breaks ties between rows of one visit id arriving together.
VISIT_TIE_ORDER = ["event_ms", "visit_date", "page_id", "user_id", "url", "app_id", "dwell_ms"]
DEDUP_TTL_MS = 36 * MS_PER_HOUR
LATENESS_ALLOWANCE_MS = 10_000
SESSION_GAP_MS = 30 * MS_PER_MINUTE


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_visits")


def unique_visitors(df: DataFrame) -> DataFrame:
    """Exact distinct users per (visit_date, page_id), keyed ``date_page``."""
    counted = distinct_count(df, ["visit_date", "page_id"], "user_id", "uv")
    return counted.select(visit_key(F.col("visit_date"), F.col("page_id")).alias("visit_key"),
                          "visit_date", "page_id", "uv")


def daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per visit date and page, as kept under ``date_page`` keys."""
    return unique_visitors(visits(spark, data_dir))


DAILY_UNIQUE_VISITORS_SQL = """
SELECT coalesce(visit_date, 'null') || '_' || coalesce(CAST(page_id AS VARCHAR), 'null') AS visit_key,
       visit_date, page_id, count(DISTINCT user_id) AS uv
FROM page_visits GROUP BY visit_date, page_id
"""


def visitor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The set of distinct user ids per ``date_page`` key, one member per row."""
    df = visits(spark, data_dir).where(F.col("user_id").isNotNull())
    return (df.select(visit_key(F.col("visit_date"), F.col("page_id")).alias("visit_key"), "user_id")
            .distinct())


VISITOR_SETS_SQL = """
SELECT DISTINCT coalesce(visit_date, 'null') || '_' || coalesce(CAST(page_id AS VARCHAR), 'null') AS visit_key,
       user_id
FROM page_visits WHERE user_id IS NOT NULL
"""


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct users per ``date_page`` key (bounded memory per key)."""
    counted = approx_distinct_count(visits(spark, data_dir), ["visit_date", "page_id"],
                                    "user_id", "uv_approx")
    return counted.select(visit_key(F.col("visit_date"), F.col("page_id")).alias("visit_key"),
                          "uv_approx")


def approx_distinct_users_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct users per app and UTC day of event time."""
    df = visits(spark, data_dir).withColumn("event_day", utc_day(F.col("event_ms")))
    return approx_distinct_count(df, ["app_id", "event_day"], "user_id", "users_approx")


def visits_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits with a ``late`` flag against a watermark 10 s behind the event
    times already seen, in arrival order."""
    return flag_late(visits(spark, data_dir), "arrival_ms", "event_ms", LATENESS_ALLOWANCE_MS)


def event_time_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time visits per app in one-minute event-time windows."""
    on_time = visits_with_lateness(spark, data_dir).where(~F.col("late"))
    start_ms = F.floor(F.col("event_ms") / MS_PER_MINUTE).cast("bigint") * MS_PER_MINUTE
    return (on_time.groupBy("app_id", start_ms.alias("_start"))
            .agg(F.count(F.lit(1)).alias("views"))
            .select("app_id", F.timestamp_millis("_start").alias("window_start"),
                    F.timestamp_millis(F.col("_start") + MS_PER_MINUTE).alias("window_end"), "views"))


def late_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late visit rows themselves (the side table of late arrivals)."""
    return visits_with_lateness(spark, data_dir).where(F.col("late")).drop("late")


def late_visit_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late visits per app and UTC arrival day, with the largest delay, from the side table that keeps them."""
    kept = new_output_dir(spark, "late_visits")
    late_visits(spark, data_dir).write.parquet(kept)
    late = spark.read.parquet(kept)
    return (late.groupBy("app_id", utc_day(F.col("arrival_ms")).alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.max(F.col("arrival_ms") - F.col("event_ms")).alias("max_delay_ms")))


_WATERMARK_SQL = """
WITH ordered AS (
  SELECT *, max(event_ms) OVER (ORDER BY arrival_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM page_visits),
flagged AS (SELECT *, coalesce(event_ms < seen - 10000, false) AS late FROM ordered)
"""

EVENT_TIME_WINDOW_COUNTS_SQL = _WATERMARK_SQL + """
SELECT app_id, make_timestamp((event_ms // 60000) * 60000 * 1000) AS window_start,
       make_timestamp(((event_ms // 60000) * 60000 + 60000) * 1000) AS window_end, count(*) AS views
FROM flagged WHERE NOT late GROUP BY app_id, event_ms // 60000
"""

LATE_VISIT_ACCOUNTING_SQL = _WATERMARK_SQL + """
SELECT app_id, CAST(make_timestamp((arrival_ms // 86400000) * 86400000 * 1000) AS DATE) AS arrival_day,
       count(*) AS late_rows, max(arrival_ms - event_ms) AS max_delay_ms
FROM flagged WHERE late GROUP BY app_id, arrival_ms // 86400000
"""


def visit_history_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append every visit to a table in folders by visit date, each once, and return the table's rows.

    A later call with the same ``work_dir`` adds the visits of new files.
    """
    work_dir = work_dir or new_output_dir(spark, "visit_history")
    run_visit_history(spark, table_source(data_dir, "page_visits"), f"{work_dir}/table", f"{work_dir}/checkpoint")
    return read_history(spark, f"{work_dir}/table", visits(spark, data_dir).schema)


def read_history(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a visit table partitioned by visit date, typed as the source
    (partition values are not re-typed from their folder names)."""
    return spark.read.schema(schema).parquet(path).select(*VISIT_COLUMNS)


def visit_dedup_ttl(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """First sighting of each visit id, forgotten 36 h after the last kept one.

    A later call with the same ``work_dir`` takes the visits of new files and remembers the ids of the last 36 h.
    """
    return run_dedup_ttl(stream_table(spark, data_dir, "page_visits").select(*VISIT_COLUMNS), "visit_id", "arrival_ms",
                         DEDUP_TTL_MS, VISIT_TIE_ORDER, work_dir or new_output_dir(spark, "visit_dedup"))


def visit_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per visit id: its first arrival (the exactly-once visit table)."""
    return first_per_key(visits(spark, data_dir), "visit_id", ["arrival_ms", *VISIT_TIE_ORDER])


def running_dwell_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user running total of dwell time in event order, one row per visit row."""
    df = visits(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("dwell_ms").isNotNull())
    scanned = ordered_scan(df, ["user_id"], ["event_ms", "arrival_ms", "visit_id"],
                           running=[Running("running_dwell_ms", "sum", F.col("dwell_ms"), "range")])
    return scanned.select("user_id", "visit_id", "event_ms", "arrival_ms", "dwell_ms",
                          F.col("running_dwell_ms").cast("bigint").alias("running_dwell_ms"))


RUNNING_DWELL_SUM_SQL = """
SELECT user_id, visit_id, event_ms, arrival_ms, dwell_ms,
       CAST(sum(dwell_ms) OVER (PARTITION BY user_id ORDER BY event_ms, arrival_ms, visit_id
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_dwell_ms
FROM page_visits WHERE user_id IS NOT NULL AND dwell_ms IS NOT NULL
"""


def visit_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event instant, UTC+8 day key and wall time of each visit, and whether
    the day the producer sent agrees."""
    df = visits(spark, data_dir)
    day = utc8_day_key(F.col("event_ms"))
    return df.select("visit_id", "event_ms", instant(F.col("event_ms")).alias("event_ts"),
                     day.alias("event_day"), utc8_wall_time(F.col("event_ms")).alias("wall_time"),
                     (F.col("visit_date") == day).alias("date_matches"))


VISIT_TIME_COLUMNS_SQL = """
SELECT visit_id, event_ms, make_timestamp(event_ms * 1000) AS event_ts,
       strftime(make_timestamp((event_ms + 28800000) * 1000), '%Y%m%d') AS event_day,
       strftime(make_timestamp((event_ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS wall_time,
       visit_date = strftime(make_timestamp((event_ms + 28800000) * 1000), '%Y%m%d') AS date_matches
FROM page_visits
"""


def observed_visit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every visit through unchanged while counting rows as a named metric.

    The count is taken by ``DataFrame.observe`` on the write itself, so it is
    summed over all tasks of the one job that writes; the written rows are
    returned.
    """
    from pyspark.sql import Observation

    out = new_output_dir(spark, "observed_visits")
    observation = Observation("passed_visits")
    observed = visits(spark, data_dir).observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.parquet(out)
    written = spark.read.parquet(out)
    passed = observation.get["rows"]
    spark.conf.set("rivulet.metrics.passed_visits", str(passed))
    return written.select(*VISIT_COLUMNS)


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits per page in one-hour event-time windows, late rows included."""
    df = visits(spark, data_dir)
    start_ms = F.floor(F.col("event_ms") / MS_PER_HOUR).cast("bigint") * MS_PER_HOUR
    return (df.groupBy(start_ms.alias("_start"), "page_id")
            .agg(F.count_distinct("visit_id").alias("views"))
            .select(F.timestamp_millis("_start").alias("window_start"),
                    F.timestamp_millis(F.col("_start") + MS_PER_HOUR).alias("window_end"),
                    "page_id", "views"))


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp((event_ms // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp(((event_ms // 3600000) * 3600000 + 3600000) * 1000) AS window_end,
       page_id, count(DISTINCT visit_id) AS views
FROM page_visits GROUP BY event_ms // 3600000, page_id
"""


def top_pages_by_uv_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pages with the most distinct users on each visit date."""
    df = visits(spark, data_dir).where(F.col("visit_date").isNotNull() & F.col("page_id").isNotNull()
                                       & F.col("user_id").isNotNull())
    uv = distinct_count(df, ["visit_date", "page_id"], "user_id", "uv")
    ranked = top_k_per_group(uv, ["visit_date"], [F.col("uv").desc(), F.col("page_id").asc()], 10,
                             spread=["page_id"])
    return ranked.select("visit_date", "rank", "page_id", "uv")


TOP_PAGES_BY_UV_PER_DAY_SQL = """
SELECT visit_date, CAST(rank AS INTEGER) AS rank, page_id, uv FROM (
  SELECT visit_date, page_id, uv,
         row_number() OVER (PARTITION BY visit_date ORDER BY uv DESC, page_id) AS rank
  FROM (SELECT visit_date, page_id, count(DISTINCT user_id) AS uv FROM page_visits
        WHERE visit_date IS NOT NULL AND page_id IS NOT NULL AND user_id IS NOT NULL
        GROUP BY visit_date, page_id)) WHERE rank <= 10
"""


def visits_in_sessions(spark: SparkSession, data_dir: str, detail: str = "page_id", tie: Sequence[str] = ("arrival_ms",),
                       latest: dict[str, Column] | None = None) -> DataFrame:
    """First sightings of all visits with a user, each with its column ``detail`` and the start of its session.

    ``latest`` adds values of the user's earlier visits, taken in the order of ``event_ms`` and ``tie``.
    """
    order = ["arrival_ms", *VISIT_TIE_ORDER]
    # Columns of the order behind the last one in use cannot change what is taken.
    order = order[:max(order.index("user_id"), order.index(detail)) + 1]
    df = visits(spark, data_dir).where(F.col("user_id").isNotNull()).select("visit_id", *order)
    once = store(first_per_key(df, "visit_id", order).select("user_id", "event_ms", "arrival_ms", "visit_id", detail),
                 "first-sightings")
    return assign_sessions(once, ["user_id"], "event_ms", SESSION_GAP_MS, tie, latest)


def app_sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and their mean length per app and UTC day, both of the session's first visit."""
    first = F.min_by("app_id", F.struct("event_ms", "arrival_ms", "visit_id"))
    sessions = visits_in_sessions(spark, data_dir, "app_id").groupBy("user_id", "session_start").agg(
        first.alias("app_id"), (F.max("event_ms") - F.min("event_ms")).alias("length"))
    return (sessions.groupBy("app_id", utc_day(F.col("session_start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.avg("length").alias("mean_length_ms")))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits split into sessions ending after 30 idle minutes."""
    sessions = visits_in_sessions(spark, data_dir, "page_id")
    return (sessions.groupBy("user_id", "session_start")
            .agg(F.max("event_ms").alias("session_end"), F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("page_id").alias("pages")))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors went from one page to the next within a session, and how many of them.

    Visits without a page take part in splitting the sessions only.
    """
    paged = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "event_ms"))
    steps = visits_in_sessions(spark, data_dir, "page_id", ["arrival_ms", "visit_id"], {"before": paged})
    # Visits of earlier sessions lie before the start of this one.
    return (steps.where(F.col("page_id").isNotNull() & (F.col("before.event_ms") >= F.col("session_start")))
            .groupBy(F.col("before.page_id").alias("from_page"), F.col("page_id").alias("to_page"))
            .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users")))


def user_retention_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the users first seen on a UTC day who are active on each later day."""
    df = visits(spark, data_dir).where(F.col("user_id").isNotNull())
    # A user's set holds calendar days, so it stays small however many visits there are.
    days = df.groupBy("user_id").agg(F.collect_set(utc_day(F.col("event_ms"))).alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    users = (active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after"))
             .agg(F.count(F.lit(1)).alias("users")))
    cohorts = users.where(F.col("days_after") == 0).select("cohort_day", F.col("users").alias("cohort_users"))
    return users.join(cohorts, "cohort_day").select(
        "cohort_day", "days_after", "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("retention"))


USER_RETENTION_BY_DAY_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day
                FROM page_visits WHERE user_id IS NOT NULL),
cohorts AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY user_id),
sizes AS (SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS days_after, cohort_users, count(*) AS users,
       count(*) / cohort_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_users
"""


_NUMBERED_SESSIONS_SQL = """
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY arrival_ms, event_ms,
      visit_date NULLS FIRST, page_id NULLS FIRST, user_id NULLS FIRST, url NULLS FIRST,
      app_id NULLS FIRST, dwell_ms NULLS FIRST) AS rn
    FROM page_visits WHERE user_id IS NOT NULL) WHERE rn = 1),
gaps AS (SELECT *, CASE WHEN lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, visit_id) IS NULL
      OR event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms, visit_id) > 1800000
      THEN 1 ELSE 0 END AS starts FROM once),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ms, visit_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM gaps)
"""

USER_SESSIONS_SQL = _NUMBERED_SESSIONS_SQL + """
SELECT user_id, min(event_ms) AS session_start, max(event_ms) AS session_end, count(*) AS visits,
       count(DISTINCT page_id) AS pages
FROM numbered GROUP BY user_id, sid
"""

APP_SESSIONS_PER_DAY_SQL = _NUMBERED_SESSIONS_SQL + """, sessions AS (
  SELECT arg_min(struct_pack(a := app_id), (event_ms, arrival_ms, visit_id)).a AS app_id,
         min(event_ms) AS starts, max(event_ms) - min(event_ms) AS length
  FROM numbered GROUP BY user_id, sid)
SELECT app_id, CAST(make_timestamp(starts * 1000) AS DATE) AS day, count(*) AS sessions, avg(length) AS mean_length_ms
FROM sessions GROUP BY ALL
"""


PAGE_TRANSITIONS_SQL = _NUMBERED_SESSIONS_SQL + """
SELECT from_page, page_id AS to_page, count(*) AS moves, count(DISTINCT user_id) AS users
FROM (SELECT *, lag(page_id) OVER (PARTITION BY user_id, sid ORDER BY event_ms, arrival_ms, visit_id) AS from_page
      FROM numbered WHERE page_id IS NOT NULL)
WHERE from_page IS NOT NULL GROUP BY from_page, page_id
"""


def behaviour_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits encoded as user-behaviour JSON messages (numbers quoted, UTC+8 time)."""
    df = visits(spark, data_dir).where(F.col("user_id").rlike(r"\Auser:[0-9]+\z")
                                       & F.col("page_id").isNotNull() & F.col("app_id").isNotNull())
    ts = F.concat(utc8_wall_time(F.col("event_ms"), "T", millis=True), F.lit("+08:00"))
    record = F.struct(F.substring(F.col("user_id"), 6, 1 << 30).alias("user_id"),
                      F.col("page_id").cast("string").alias("item_id"),
                      F.col("app_id").alias("category_id"), F.lit("pv").alias("behavior"),
                      ts.alias("ts"))
    return df.select(F.to_json(record).alias("value"))


def behaviour_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unkeyed behaviour messages to publish to the behaviour topic."""
    return behaviour_messages(spark, data_dir)


def visit_parity_split(spark: SparkSession, data_dir: str, labels: Sequence[str] = ("even", "odd")) -> DataFrame:
    """The visit stream split into even and odd users, each group delivered to a folder of its own."""
    out, checkpoint = new_output_dir(spark, "user_groups"), new_output_dir(spark, "user_groups_checkpoint")
    schema = visits(spark, data_dir).schema
    # The pattern matches the table both as one file and as a folder of files.
    run_user_groups(spark, f"{data_dir}/page_visits.parquet*", schema, out, checkpoint, labels)
    return spark.read.schema(schema.add("label", "string")).parquet(out).select("label", *VISIT_COLUMNS)


VISIT_PARITY_SPLIT_SQL = """
SELECT CASE WHEN right(user_id, 1) IN ('0', '2', '4', '6', '8') THEN 'even' ELSE 'odd' END AS label, *
FROM page_visits WHERE regexp_full_match(user_id, 'user:[0-9]+')
"""
