"""Order-dependent jobs against brute-force models on the real tables."""

import os

import pandas as pd
import pytest

from rivulet.plans import cells, text, visits
from tests import models

FOLDERS = ["sf0.01", "odd"]


def _pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _none(v):
    return None if pd.isna(v) else v


@pytest.mark.parametrize("folder", FOLDERS)
def test_visit_dedup_ttl(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = _pdf(data_dir, "page_visits")
    rows = [{k: _none(v) for k, v in r.items()} for r in pdf.to_dict("records")]
    tie = ["arrival_ms"] + visits.VISIT_TIE_ORDER
    rows.sort(key=lambda r: tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in tie))
    want = sorted((r["visit_id"], r["arrival_ms"], r["event_ms"], r["url"])
                  for r in models.keep_with_ttl(rows, visits.DEDUP_TTL_MS))
    got = sorted((r.visit_id, r.arrival_ms, r.event_ms, r.url)
                 for r in visits.visit_dedup_ttl(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_pattern_next(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = _pdf(data_dir, "pattern_lines").sort_values("seq")
    events = []
    for seq, line in zip(pdf["seq"], pdf["line"]):
        if line == "":
            continue
        f = models.split_trimmed(line, ",")
        if len(f) != 2:
            continue
        i = models.strict_int(f[0])
        if i is not None:
            events.append((seq, i, f[1]))
    want = sorted((a[0], b[0], f"{a[1]},{a[2]} && {b[1]},{b[2]}")
                  for a, b in zip(events, events[1:]) if a[1] == 42 and b[1] >= 10)
    got = sorted(tuple(r) for r in cells.pattern_next(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_tokenize_lines(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = _pdf(data_dir, "text_lines")
    want = sorted((lid, mode, pos, tok) for lid, line in zip(pdf["line_id"], pdf["line"])
                  for mode in ("lower", "keep_case", "comma")
                  for pos, tok in enumerate(models.tokens(line, mode)))
    got = sorted(tuple(r) for r in text.tokenize_lines(spark, data_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_ordered_pushes(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pdf = _pdf(data_dir, "text_lines").sort_values(["ts_ms", "line_id"])
    lines = list(pdf["line"])
    got_cells = sorted((int(r.row_key), r.value) for r in text.cell_append(spark, data_dir).collect())
    assert got_cells == list(enumerate(lines))
    got_list = sorted((r.position, r.value) for r in text.word_list_push(spark, data_dir).collect())
    assert got_list == list(enumerate(reversed(lines)))
    records = [(lid, pos, tok) for lid, line in zip(pdf["line_id"], pdf["line"])
               for pos, tok in enumerate(models.tokens(line, "keep_case"))]
    size = 1000
    full = len(records) // size
    want = sorted((lid, pos, tok, k // size, k // size < full) for k, (lid, pos, tok) in enumerate(records))
    got = sorted(tuple(r) for r in text.threshold_batches(spark, data_dir, size).collect())
    assert got == want
