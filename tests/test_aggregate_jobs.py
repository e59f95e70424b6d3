"""Aggregating jobs: error bounds of the approximate ones, laws of merges, round trips."""

import collections
import datetime as dt
import math
import os

import pandas as pd
import pytest

from rivulet.plans import metrics, products, text, visits
from tests import models

FOLDERS = ["sf0.01", "odd"]


def _pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _key(date, page):
    return f"{'null' if date is None or pd.isna(date) else date}_{'null' if page is None or pd.isna(page) else int(page)}"


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = _pdf(data_dir, "page_visits")
    exact = collections.defaultdict(set)
    for d, p, u in zip(pdf["visit_date"], pdf["page_id"], pdf["user_id"]):
        exact[_key(d, p)]
        if u is not None:
            exact[_key(d, p)].add(u)
    got = {r.visit_key: r.uv_approx for r in visits.approx_daily_unique_visitors(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for k, users in exact.items():
        assert abs(got[k] - len(users)) <= max(2, 0.05 * len(users))
    per_app = collections.defaultdict(set)
    for a, e, u in zip(pdf["app_id"], pdf["event_ms"], pdf["user_id"]):
        key = (a, (dt.date(1970, 1, 1) + dt.timedelta(days=int(e) // 86_400_000)))
        per_app[key]
        if u is not None:
            per_app[key].add(u)
    got_app = {(r.app_id, r.event_day): r.users_approx
               for r in visits.approx_distinct_users_per_app(spark, data_dir).collect()}
    assert set(got_app) == set(per_app)
    for k, users in per_app.items():
        assert abs(got_app[k] - len(users)) <= max(2, 0.05 * len(users))


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles_within_rank_bound(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = _pdf(data_dir, "metric_points")
    groups = collections.defaultdict(list)
    for ts, f, t in zip(pdf["ts_ms"], pdf["fields"], pdf["tags"]):
        tags, fields = dict(t), dict(f)
        if tags.get("host_ip") is not None and fields.get("usedPercent") is not None:
            groups[(tags["host_ip"], dt.date(1970, 1, 1) + dt.timedelta(days=int(ts) // 86_400_000))].append(
                fields["usedPercent"])
    got = {(r.host_ip, r.day): r for r in metrics.approx_usage_percentiles(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].points == n
        for q, v in ((0.5, got[key].p50), (0.95, got[key].p95), (0.99, got[key].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitter_guarantees(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = _pdf(data_dir, "text_lines")
    counts = collections.Counter(t for line in pdf["line"] for t in models.tokens(line, "lower"))
    n = sum(counts.values())
    got = {r.word: r.est_count for r in text.approx_frequent_words(spark, data_dir).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.0005 * n
        assert abs(est - counts[w]) <= 0.0005 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_word_counts_and_windows(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = _pdf(data_dir, "text_lines")
    keep = collections.Counter(t for line in pdf["line"] for t in models.tokens(line, "keep_case"))
    got = {r.word: r["count"] for r in text.rolling_word_count(spark, data_dir).collect()}
    assert got == dict(keep)
    cells = sorted(tuple(r) for r in text.word_count_cells(spark, data_dir).collect())
    assert cells == sorted((w, "col_fam1", "name", str(c)) for w, c in keep.items() if w != "")
    sliding = collections.Counter()
    for ts, line in zip(pdf["ts_ms"], pdf["line"]):
        sec = int(ts) // 1000 * 1000
        for tok in models.tokens(line, "comma"):
            for start in (sec - 1000, sec):
                sliding[(start, tok)] += 1
    got_sliding = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000), r.word): r["count"]
                   for r in text.sliding_word_count(spark, data_dir).collect()}
    assert got_sliding == dict(sliding)
    per_day = collections.defaultdict(collections.Counter)
    for ts, line in zip(pdf["ts_ms"], pdf["line"]):
        day = dt.date(1970, 1, 1) + dt.timedelta(days=int(ts) // 86_400_000)
        per_day[day].update(models.tokens(line, "lower"))
    want_top = sorted((day, i + 1, w, c) for day, cnt in per_day.items()
                      for i, (w, c) in enumerate(sorted(cnt.items(), key=lambda x: (-x[1], x[0]))[:20]))
    got_top = sorted(tuple(r) for r in text.top_words_per_day(spark, data_dir).collect())
    assert got_top == want_top


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_visit_table_laws(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    table = visits.visit_dedup_first(spark, data_dir)
    pdf = _pdf(data_dir, "page_visits")
    assert table.count() == pdf["visit_id"].nunique()
    again = visits.first_per_key(table, "visit_id", ["arrival_ms", *visits.VISIT_TIE_ORDER])
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_catalog_merge_in_batches(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    updates = products.products(spark, data_dir)
    whole = products.product_catalog_merge(spark, data_dir)
    a = updates.where("update_ms % 3 = 0")
    b = updates.where("update_ms % 3 <> 0")
    stepwise = products.merge_catalog(products.merge_catalog(updates.limit(0), b), a)
    twice = products.merge_catalog(stepwise, a)
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(stepwise) == rows(whole) == rows(twice)
    assert whole.count() == _pdf(data_dir, "products")["id"].nunique()


@pytest.mark.parametrize("folder", FOLDERS)
def test_written_outputs_round_trip(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lines = sorted(_pdf(data_dir, "text_lines")["line"])
    assert sorted(r.value for r in text.text_export(spark, data_dir).collect()) == lines
    pdf = _pdf(data_dir, "page_visits")
    source = visits.visits(spark, data_dir)
    for job in (visits.visit_history_table, visits.observed_visit_count):
        out = job(spark, data_dir)
        assert out.schema == source.schema
        assert out.count() == len(pdf)
        assert out.exceptAll(source).count() == 0 and source.exceptAll(out).count() == 0
    assert spark.conf.get("rivulet.metrics.passed_visits") == str(len(pdf))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rule_enrichment(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rules = _pdf(data_dir, "alert_rules").sort_values(["updated_ms", "rule_id"])
    target = {}
    for t, tg in zip(rules["rule_type"], rules["target"]):
        target[t] = tg
    pdf = _pdf(data_dir, "metric_points")
    want = []
    for name, ts, tags in zip(pdf["name"], pdf["ts_ms"], pdf["tags"]):
        tags = dict(tags)
        if "type" not in tags and "type_id" not in tags:
            continue
        a = target.get(tags.get("type")) if "type" in tags else None
        b = tags.get("type_id")
        tid = ("null" if a is None else a) + ("null" if b is None else b)
        want.append((name, int(ts), tid, tuple(sorted({**tags, "target_id": tid}.items()))))
    got = [(r.name, r.ts_ms, r.target_id, tuple(sorted(r.tags.items())))
           for r in metrics.metric_rule_enrichment(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
