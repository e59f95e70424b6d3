"""Operators on small hand-built inputs, with every larger key cut into ranges."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rivulet.functions.parse import delimited_fields
from rivulet.functions.text import tokens
from rivulet.operators.aggregates import top_k_per_group
from rivulet.operators.batches import place_items, threshold_batches
from rivulet.operators.dedup import keep_with_ttl
from rivulet.operators.joins import latest_version_before, pair_once
from rivulet.operators.patterns import next_match
from rivulet.operators.sequence import Running, ordered_scan
from rivulet.operators.sessions import assign_sessions
from rivulet.operators.windows import count_windows, flag_late
from rivulet.plans import visits

HOUR = 3_600_000


@pytest.fixture
def tiny_chunks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_count_windows_emit_full_groups_only(spark, tiny_chunks):
    rows = [(1, i, v) for i, v in enumerate([3, 3, 3, 3, 5, 7])] + [(2, i, v) for i, v in enumerate([4, 2, 5])]
    rows += [(None, 0, 1), (None, 1, 2)]  # a null key forms its own group
    df = spark.createDataFrame(rows, "key long, seq long, value long")
    got = sorted((r.key, r.window_no, r.total / 3) for r in count_windows(df, ["key"], ["seq"], "value", 3).collect())
    assert got == [(1, 1, 3.0), (1, 2, 5.0), (2, 1, 11 / 3)]


def test_running_sum_per_key(spark, tiny_chunks):
    rows = [(1, i, v) for i, v in enumerate([3, 3, 3, 3, 5, 7])] + [(2, i, v) for i, v in enumerate([4, 2, 5])]
    df = spark.createDataFrame(rows, "key long, seq long, value long")
    got = ordered_scan(df, ["key"], ["seq"], running=[Running("total", "sum", F.col("value"))])
    assert sorted((r.key, r.seq, r.total) for r in got.collect()) == [
        (1, 0, 3), (1, 1, 6), (1, 2, 9), (1, 3, 12), (1, 4, 17), (1, 5, 24), (2, 0, 4), (2, 1, 6), (2, 2, 11)]


def test_truncated_pair_average(spark, tiny_chunks):
    df = spark.createDataFrame([(1, 0, -3), (1, 1, -4), (2, 0, 3), (2, 1, 4), (2, 2, 9)], "id long, seq long, price long")
    got = count_windows(df, ["id"], ["seq"], "price", 2).select("id", F.expr("total div 2").alias("avg"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, -3), (2, 3)]


def test_pair_once(spark, tiny_chunks):
    # items L1 L2 L3 and placements R1 R2 on one order id, arriving L1 L2 R1 R2 L3
    left = spark.createDataFrame([(7, 1, "L1"), (7, 2, "L2"), (7, 5, "L3"), (8, 1, "only")],
                                 "oid long, t long, name string")
    right = spark.createDataFrame([(7, 3, "R1"), (7, 4, "R2")], "oid long, t long, name string")
    got = pair_once(left, right, "oid", ["t"]).select("oid", "l.name", "r.name").collect()
    assert sorted(tuple(r) for r in got) == [(7, "L2", "R1"), (7, "L3", "R2")]


def test_keep_with_ttl(spark, tiny_chunks):
    rows = [("a", h * HOUR, str(h)) for h in (0, 30, 40, 75, 76)] + [("a", 0, "copy")] + [("b", 5, "x")]
    df = spark.createDataFrame(rows, "id string, t long, tag string")
    got = keep_with_ttl(df, "id", "t", 36 * HOUR, ["tag"]).collect()
    assert sorted((r.id, r.t // HOUR, r.tag) for r in got) == [("a", 0, "0"), ("a", 40, "40"), ("a", 76, "76"), ("b", 0, "x")]


def test_pattern_adjacency(spark, tiny_chunks):
    ids = [42, 42, 10, 42, 9, 11]
    df = spark.createDataFrame([(i, v, f"n{i}") for i, v in enumerate(ids)], "seq long, id int, name string")
    got = next_match(df, [], "seq", ["seq", "id"], lambda e: e["id"] == 42, lambda e: e["id"] >= 10)
    assert sorted((r.first_id, r.next_id, r.first_seq) for r in got.collect()) == [(42, 10, 1), (42, 42, 0)]


def test_late_flags(spark, tiny_chunks):
    # arrival, event: the third row is more than 10 s behind the greatest event seen before it
    df = spark.createDataFrame([(1, 100_000), (2, 50_000), (3, 85_000), (3, 99_000), (4, 95_000)],
                               "arrival long, event long")
    got = flag_late(df, "arrival", "event", 10_000).collect()
    assert sorted((r.arrival, r.event, r.late) for r in got) == [
        (1, 100_000, False), (2, 50_000, True), (3, 85_000, True), (3, 99_000, False), (4, 95_000, False)]


def test_sessions(spark, tiny_chunks):
    t = [0, 10, 40, 71, 101, 200]
    df = spark.createDataFrame([("u", m * 60_000) for m in t], "user string, ts long")
    got = assign_sessions(df, ["user"], "ts", 30 * 60_000).groupBy("session_start").count().collect()
    assert sorted((r.session_start // 60_000, r["count"]) for r in got) == [(0, 3), (71, 2), (200, 1)]


def test_tokenizer_modes(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",",), ("--Hi there!",), ("Caféx  TO to",)], "line string")
    got = df.select(tokens(F.col("line"), "comma").alias("c"), tokens(F.col("line"), "keep_case").alias("k"),
                    tokens(F.col("line"), "lower").alias("l")).collect()
    assert [r.c for r in got] == [["a", "", "b"], [""], [], ["--Hi there!"], ["Caféx  TO to"]]
    assert [r.k for r in got] == [["a", "b"], [""], [], ["", "Hi", "there"], ["Caf", "x", "TO", "to"]]
    assert [r.l for r in got] == [["a", "b"], [], [], ["hi", "there"], ["caf", "x", "to", "to"]]


def test_words_come_from_one_split_of_the_line(spark):
    df = spark.createDataFrame([(None,), ("",), (" !\n",), ("!a",), ("a !",), ("_1\u00a0\U0001f600b--C",)], "line string")
    got = df.select(tokens(F.col("line"), "keep_case").alias("words"))
    assert got._jdf.queryExecution().analyzed().toString().count("split(") == 1
    assert [r.words for r in got.collect()] == [None, [""], [], ["", "a"], ["a"], ["_1", "b", "C"]]


def test_fields_come_from_one_split_of_the_line(spark):
    df = spark.createDataFrame([(None,), ("",), (",,",), (",a",), ("1, b,,c ,,",), ("x;y,",)], "line string")
    got = df.select(delimited_fields(F.col("line")).alias("fields"))
    assert got._jdf.queryExecution().analyzed().toString().count("split(") == 1
    got = df.select(delimited_fields(F.col("line")).alias("fields"), delimited_fields(F.col("line"), "[;,]").alias("either"))
    assert [r.fields for r in got.collect()] == [None, [""], [], ["", "a"], ["1", " b", "", "c "], ["x;y"]]
    assert [r.either for r in got.collect()] == [None, [""], [], ["", "a"], ["1", " b", "", "c "], ["x", "y"]]


def test_latest_value_is_found_across_ranges(spark, tiny_chunks):
    # A value is followed by up to 70 rows without one, which is more than a range holds.
    rows = [("hot", i, i if i in (3, 4, 80, 81) else None) for i in range(150)] + [("small", 0, None), ("small", 1, 7), ("small", 2, None)]
    df = spark.createDataFrame(rows, "key string, at long, value long")
    for keys in (["key"], []):
        got = ordered_scan(df, keys, ["at", "key"], latest={"before": F.col("value")}).collect()
        assert len(got) == len(rows)
        for r in got:
            earlier = [(at, key, v) for key, at, v in rows if v is not None and (not keys or key == r.key) and (at, key) < (r.at, r.key)]
            assert r.before == (max(earlier)[2] if earlier else None)


def test_page_moves_skip_visits_without_a_page(spark, monkeypatch):
    # Every third visit has no page, and every tenth comes after a pause that ends the session.
    pages, at, moves, before = [None if i % 3 == 1 else i % 4 for i in range(200)], [], {}, None
    for i, page in enumerate(pages):
        at.append(1000 * i + (i // 10) * visits.SESSION_GAP_MS)
        before = None if i % 10 == 0 else before
        if page is not None:
            if before is not None:
                moves[before, page] = moves.get((before, page), 0) + 1
            before = page
    rows = [(f"v{i}", "20260301", page, "u", "url", "app", at[i], at[i], 5) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "visit_id string, visit_date string, page_id int, user_id string, url string, "
                                        "app_id string, event_ms long, arrival_ms long, dwell_ms long")
    stored, store = [], visits.store
    monkeypatch.setattr(visits, "visits", lambda *_: table)
    monkeypatch.setattr(visits, "store", lambda df, name: stored.append(name) or store(df, name))
    got = visits.page_transitions(spark, "").collect()
    assert {(r.from_page, r.to_page): r.moves for r in got} == moves and {r.users for r in got} == {1}
    assert stored == ["first-sightings"]


def test_top_k_is_exact_with_buckets(spark):
    rows = [("d", f"w{i}", c) for i, c in enumerate([5, 9, 9, 1, 7, 3, 9, 2])]
    df = spark.createDataFrame(rows, "day string, word string, n long")
    got = top_k_per_group(df, ["day"], [F.col("n").desc(), F.col("word")], 3, spread=["word"], buckets=3)
    assert [(r.rank, r.word) for r in got.orderBy("rank").collect()] == [(1, "w1"), (2, "w2"), (3, "w6")]


def test_as_of_version(spark):
    versions = spark.createDataFrame([("cpu", 10, 1, "A"), ("cpu", 20, 2, "B"), ("cpu", 20, 3, "C"), ("mem", 5, 4, "M")],
                                     "type string, at long, id long, target string")
    events = spark.createDataFrame([("cpu", 9), ("cpu", 10), ("cpu", 25), ("mem", 1), (None, 30), ("disk", 30)],
                                   "type string, ts long")
    got = latest_version_before(events, versions, F.col("type"), F.col("ts"), "type", "at", ["id"], ["id", "target"])
    assert sorted((r.type or "", r.ts, r["_version"] and r["_version"]["target"]) for r in got.collect()) == [
        ("", 30, None), ("cpu", 9, None), ("cpu", 10, "A"), ("cpu", 25, "C"), ("disk", 30, None), ("mem", 1, None)]


def test_versions_are_found_in_histories_of_any_length(spark):
    versions = spark.createDataFrame(
        [(f"k{n}", 10 * i, i) for n in range(18) for i in range(n)] + [("k3", None, 99)], "type string, at long, id long")
    events = spark.createDataFrame([(f"k{n}", ts) for n in range(18) for ts in range(-5, 185, 5)] + [("k3", None)], "t string, ts long")
    got = latest_version_before(events, versions, F.col("t"), F.col("ts"), "type", "at", ["id"], ["id"]).collect()
    assert len(got) == 18 * 38 + 1
    for row in got:
        known = int(row["t"][1:])
        expected = None if row["ts"] is None or row["ts"] < 0 or not known else min(row["ts"] // 10, known - 1)
        assert (row["_version"] and row["_version"]["id"]) == expected, row


def counted(df, reads):
    """``df``, whose rows add to the accumulator ``reads`` each time they are computed."""
    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch
    return df.mapInArrow(count, df.schema)


def test_keep_with_ttl_computes_its_input_a_fixed_number_of_times(spark):
    rows = [("a", h * HOUR, str(h)) for h in range(0, 400, 10)] + [(f"k{i}", i, "x") for i in range(40)]
    df, reads = spark.createDataFrame(rows, "id string, t long, tag string"), spark.sparkContext.accumulator(0)
    got = keep_with_ttl(counted(df, reads), "id", "t", 36 * HOUR, ["tag"]).collect()
    assert sorted(r.t for r in got if r.id == "a") == [h * HOUR for h in range(0, 400, 40)]
    assert len(got) == 50
    assert reads.value <= 3 * len(rows)


def test_placed_rows_are_cut_without_computing_them_again(spark, tiny_chunks):
    rows = [(n, [f"w{n}{k}" for k in range(n % 3)]) for n in range(12)] + [(12, None)]
    df, reads = spark.createDataFrame(rows, "n long, words array<string>"), spark.sparkContext.accumulator(0)
    placed = place_items(counted(df, reads), ["n"], "words").persist()
    assert placed.agg(F.max("_end")).first()[0] == 12
    before = reads.value
    got = threshold_batches(placed, ["n"], 5, "words").orderBy("n", "pos").collect()
    placed.unpersist()
    assert reads.value == before
    assert [(r["item"], r["batch_no"], r["released"]) for r in got] == [
        (word, k // 5, k < 10) for k, word in enumerate(w for _, words in rows for w in words or [])]


@pytest.mark.parametrize("query, want", [
    ("page_transitions", [(1, 2, 50, 1), (2, 1, 49, 1)]),
    ("app_sessions_per_day", [("app", date(1970, 1, 1), 21, 99_000 / 21)]),
    ("user_sessions", sorted([("u", 0, 99_000, 100, 2)] + [(f"u{i}", i, i, 1, 1) for i in range(20)])),
])
def test_session_queries_compute_first_sightings_once(spark, monkeypatch, query, want):
    # One user who changes between two pages without a pause, each visit delivered twice; others with one visit.
    rows = [(f"v{i}", "20260301", 1 + i % 2, "u", "url", "app", i * 1000, i * 1000 + late, 5) for i in range(100) for late in (0, 7)]
    rows += [(f"w{i}", "20260301", 1, f"u{i}", "url", "app", i, i, 5) for i in range(20)]
    table = spark.createDataFrame(rows, "visit_id string, visit_date string, page_id int, user_id string, url string, "
                                        "app_id string, event_ms long, arrival_ms long, dwell_ms long")
    reads = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(visits, "visits", lambda *_: counted(table, reads))
    assert sorted(tuple(r) for r in getattr(visits, query)(spark, "").collect()) == want
    assert reads.value == len(rows)
