"""Periodic runs of small texts made up for the tests, compared with trying every period."""

import random

import numpy as np

from rivulet.llm import runs as module
from rivulet.llm.runs import Agreement, collapse_runs, recompress

SCHEMA = "doc_id long, text string, runs string, collapsed long"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], SCHEMA)


def runs_by_trying(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        agree = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, same in enumerate(agree):
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def invented(draw):
    letters = "abcd"[:draw.randint(1, 4)]
    words = [draw.choice(letters) for _ in range(draw.randint(0, 40))]
    for _ in range(draw.randint(0, 3)):
        part, at = [draw.choice(letters) for _ in range(draw.randint(1, 9))], draw.randint(0, len(words))
        words[at:at] = (part * 8)[:draw.randint(0, 8 * len(part))]
    return words


def check(spark, texts):
    for row in collapse_runs(frame(spark, [" ".join(t) for t in texts])).collect():
        words = texts[row["doc_id"]]
        expected = runs_by_trying(words)
        assert [tuple(r) for r in row["runs"]] == expected
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row["collapsed"].split() == [w for i, w in enumerate(words) if i not in dropped]


def test_runs_agree_with_trying_every_period(spark):
    draw = random.Random(7)
    check(spark, [invented(draw) for _ in range(600)])


def test_candidates_and_texts_in_parts_give_the_same_runs(monkeypatch):
    draw = random.Random(8)
    monkeypatch.setattr(module, "CANDIDATES", 5)
    texts = [" ".join(invented(draw)).encode() for _ in range(200)]
    together = list(module._collapse(texts))
    monkeypatch.setattr(module, "CANDIDATES", 1 << 18)
    assert together == [found for text in texts for found in module._collapse([text])]


def test_long_texts_are_searched_whole(spark):
    draw = random.Random(9)
    plain = [f"w{draw.randrange(10 ** 6)}" for _ in range(60_000)]
    period = plain[:7_000]
    row = collapse_runs(frame(spark, [" ".join(plain + period * 5), "same " * 200_000])).orderBy("doc_id").collect()
    assert [tuple(r) for r in row[0]["runs"]] == [(60_000, 35_000, 7_000)]
    assert row[0]["collapsed"].split() == plain + period
    assert [tuple(r) for r in row[1]["runs"]] == [(0, 200_000, 1)] and row[1]["collapsed"] == "same"


def test_grammar_tells_how_far_places_agree():
    draw = random.Random(10)
    for _ in range(100):
        symbols = np.array([draw.randrange(3) for _ in range(draw.randint(2, 80))])
        first, second = np.triu_indices(len(symbols), 1)
        expected = [next((k for k in range(len(symbols) - j) if symbols[i + k] != symbols[j + k]), len(symbols) - j)
                    for i, j in zip(first, second)]
        assert Agreement(recompress(symbols))(first, second).tolist() == expected


def test_odd_texts_and_empty_tables(spark):
    texts = [None, "", " \n\t", "a\xa0b a", "x x x x x", "x\nx\tx x  x x", "x x x x x x"]
    got = collapse_runs(frame(spark, texts)).orderBy("doc_id").collect()
    assert set(got[0].asDict()) == {"doc_id", "text", "runs", "collapsed"}
    assert [(len(r["runs"]), r["collapsed"]) for r in got] == [
        (0, ""), (0, ""), (0, ""), (0, "a\xa0b a"), (0, "x x x x x"), (1, "x"), (1, "x")]
    assert collapse_runs(frame(spark, ["a"]).limit(0)).count() == 0
