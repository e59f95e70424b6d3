"""Topic ingest, lookups and encodings against plain-Python decoding."""

import datetime as dt
import json
import os

import pandas as pd
import pytest
from rivulet.plans import metrics, visits

FOLDERS = ["sf0.01", "odd"]


def _messages(data_dir, topic):
    pdf = pd.read_parquet(os.path.join(data_dir, "topic_messages.parquet"))
    pdf = pdf[pdf["topic"] == topic]
    return [(int(p), int(o), None if v is None else v) for p, o, v in zip(pdf["kpartition"], pdf["koffset"], pdf["value"])]


@pytest.mark.parametrize("folder", FOLDERS)
def test_behaviour_publish_decodes_back(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = pd.read_parquet(os.path.join(data_dir, "page_visits.parquet"))
    keep = pdf[pdf["user_id"].fillna("").str.fullmatch(r"user:[0-9]+") & pdf["page_id"].notna()
               & pdf["app_id"].notna()]
    got = [r.value for r in visits.behaviour_publish(spark, data_dir).collect()]
    assert len(got) == len(keep)
    sample = json.loads(got[0])
    assert list(sample) == ["user_id", "item_id", "category_id", "behavior", "ts"]
    assert " " not in got[0] and sample["ts"].endswith("+08:00") and len(sample["ts"]) == 29
    want = sorted(f'{{"user_id":"{u[5:]}","item_id":"{int(p)}","category_id":"{a}","behavior":"pv","ts":"'
                  + (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(e) + 8 * 3600 * 1000)).strftime(
                      "%Y-%m-%dT%H:%M:%S.%f")[:-3] + '+08:00"}'
                  for u, p, a, e in zip(keep["user_id"], keep["page_id"], keep["app_id"], keep["event_ms"]))
    assert sorted(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_metric_json_export(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = pd.read_parquet(os.path.join(data_dir, "metric_points.parquet"))
    want = []
    for name, ts, fields, tags in zip(pdf["name"], pdf["ts_ms"], pdf["fields"], pdf["tags"]):
        f = {k: v for k, v in dict(fields).items() if k != "usedPercent"}
        if f.get("used") is not None and f.get("max") not in (None, 0):
            f["usedPercent"] = f["used"] / f["max"] * 100
        want.append(json.dumps({"name": name, "timestamp": int(ts), "fields": f, "tags": dict(tags)},
                               sort_keys=True))
    got = [json.dumps(json.loads(r.value), sort_keys=True) for r in metrics.metric_json_export(spark, data_dir).collect()]
    assert sorted(got) == sorted(want)
