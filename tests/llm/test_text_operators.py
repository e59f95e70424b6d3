"""Operators on documents, on small rows made up for the tests, odd ones included."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rivulet.llm.licenses import scan_licenses
from rivulet.llm.line_dedup import dedup_lines, likely_among
from rivulet.llm.mixing import emit_mix, plan_mix
from rivulet.llm.quality import clean_lines, repeated_words
from rivulet.llm.sharding import shuffle_into_shards
from rivulet.llm.shingle_join import keep_one_each, near_duplicates
from rivulet.llm.words import word_count, words

SCHEMA = "doc_id long, text string, source string, shard string"
ODD = [(None, None, None, "x"), (None, "", "a", None), (5, "  \n ", "a", "y"), (5, "  \n ", "a", "y"), (6, None, "b", "z")]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s", "old") for i, t in enumerate(texts)], SCHEMA)


def invented(n, seed=0):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]


@pytest.mark.parametrize("operator, added", [
    (clean_lines, {"clean_text", "kept_words", "lines_kept"}),
    (dedup_lines, {"removed_lines"}),
    (lambda d: shuffle_into_shards(d, 3), {"shard", "slot"}),
    (lambda d: plan_mix(d, "source", word_count(F.col("text")), [F.col("doc_id")]),
     {"mix_size", "source_size", "target", "copies"}),
])
def test_odd_and_empty_tables_keep_their_rows(spark, operator, added):
    odd = spark.createDataFrame(ODD, SCHEMA)
    got = operator(odd)
    assert set(got.columns) == set(odd.columns) | added
    assert Counter((r["doc_id"], r["text"]) for r in got.collect()) == Counter((r[0], r[1]) for r in ODD)
    assert operator(odd.limit(0)).count() == 0


def test_lines_go_when_an_earlier_one_differs_in_one_word_at_most(spark):
    line = "one two three four five six"
    near = ["one two three four five seven", "one two three four five", "zero one two three four five six"]
    far = ["one nine three nine five six", "six five four three two one", "one two"]
    texts = [line, *near, *far, "one two", f"{line}\nsomething else that is new", None, ""]
    got = {r["doc_id"]: r["text"] for r in dedup_lines(frame(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [
        line, "", "", "", far[0], far[1], "one two", "", "something else that is new", None, ""]


def test_short_lines_go_only_when_they_repeat_exactly(spark):
    texts = ["Read more\n\n这是一个重复的段落。\n\nend", "Read this\n\n这是一个重复的段落。\n \nRead more\nend", "end"]
    got = dedup_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r["text"], r["removed_lines"]) for r in got] == [(texts[0], 0), ("Read this\n\n ", 3), ("", 1)]


def test_near_lines_agree_with_comparing_all_pairs(spark):
    draw = random.Random(3)
    lines = [" ".join(draw.choice("abc") for _ in range(draw.randint(4, 7))) for _ in range(150)]

    def close(a, b):
        a, b = a.split(), b.split()
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    expected = [None if any(close(lines[j], lines[i]) for j in range(i)) else lines[i] for i in range(len(lines))]
    got = {r["doc_id"]: r["text"] or None for r in dedup_lines(frame(spark, lines)).collect()}
    assert [got[i] for i in range(len(lines))] == expected


def test_texts_are_shuffled_when_the_search_for_repeats_is_over(spark):
    got = dedup_lines(frame(spark, ["one two three four", "one two three five"]))
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert [r["removed_lines"] for r in got.orderBy("doc_id").collect()] == [0, 1]


def test_rows_that_a_join_needs_pass_and_most_others_do_not(spark):
    rows = spark.range(-20_000, 20_000).select("id", F.xxhash64("id").alias("hash"))
    wanted = rows.where(F.col("id") % 40 == 0).select("hash")
    passed = {r["id"] for r in likely_among(rows, F.col("hash"), wanted).collect()}
    assert passed >= set(range(-20_000, 20_000, 40)) and len(passed) < 1_100
    assert likely_among(rows, F.col("hash"), wanted.limit(0)).count() == 0


def test_repeated_words_counts_every_word_in_a_repeated_window(spark):
    texts = ["a b c d e f a b c d e", "x x x x x x x", "a b c d", "a b c d e a b c d f"]
    df = frame(spark, texts).select("doc_id", repeated_words(words(F.col("text"))).alias("n")).orderBy("doc_id")
    assert [r["n"] for r in df.collect()] == [10, 7, 0, 0]


def test_quality_rules_remove_lines_and_reject_documents(spark):
    prose = "This is a plain sentence with quite a few words in it."
    texts = [prose, f"{prose}\nhome | news | sport | login", "home | news | sport | login",
             "BUY!! NOW!! THIS!! IS!! THE!! BEST!! OFFER!! EVER!!", f"{prose}\nAll rights reserved."]
    got = clean_lines(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["lines_kept"] for r in got] == [True, True, False, False, True]
    assert [r["clean_text"] for r in got] == [prose, prose, "", "", prose]


def test_license_phrases_and_notices(spark):
    texts = ["CC BY, and again cc-by!", "Licensed under the Apache License, Version 2.0", "nothing here", None,
             "GNU General Public License; all rights reserved"]
    got = scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in got] == [
        (2, 0, 4, "cc-by", "cc-by"), (0, None, None, "", "apache"), (0, None, None, "", ""), (0, None, None, "", ""),
        (2, 1, 4, "gpl,reserved", "gpl,reserved")]


def test_notices_are_verified_on_their_words(spark):
    notice = "This source code form is subject to the terms of the Mozilla Public License."
    texts = ["Released under the MIT License (MIT License).", notice, notice.replace("subject", "now fully subject"),
             "Mozilla Public License, to the terms of the subject, source code form is this", notice.replace("form is", "is")]
    got = scan_licenses(frame(spark, texts + texts[:1])).orderBy("doc_id").collect()
    assert [(r["labels"], r["score"]) for r in got] == [
        ("mit", 1.0), ("mpl", 1.0), ("mpl", 12 / 13), ("", 0.0), ("mpl", 11 / 13), ("mit", 1.0)]


def test_one_word_more_makes_another_license(spark):
    notice = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    texts = [notice.format(terms) for terms in
             ["", "-ShareAlike", "-NonCommercial", "-NonCommercial-NoDerivatives", "-SomethingElse"]]
    texts += [texts[2].replace("This work is", "This is"), "CC BY-ND",
              "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
              " by the Free Software Foundation"]
    got = scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["labels"] for r in got] == [
        "cc-by", "cc-by-sa", "cc-by-nc", "cc-by-nc-nd", "", "cc-by-nc", "cc-by,cc-by-nd", "gpl,lgpl"]


def test_license_phrases_agree_with_a_plain_search(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["cc", "by", "CC-BY", "all", "rights", "reserved", "general", "public", "license", "é"])
                      for _ in range(draw.randint(0, 60))) for _ in range(60)] + ["all rights reserved " * 5000, None]
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    got = {r["doc_id"]: r for r in scan_licenses(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ws = (text or "").lower().replace("-", " ").split()
        found = [(at, label) for phrase, label in phrases.items() for at in range(len(ws))
                 if ws[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in found]
        assert (got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"], got[i]["base_labels"]) == (
            len(ws), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))
    assert scan_licenses(frame(spark, texts).limit(0)).count() == 0


def test_repeated_rows_keep_their_licenses(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.")] * 2, "doc_id long, text string")
    assert [(r["n_base"], r["labels"]) for r in scan_licenses(docs).collect()] == [(1, "reserved")] * 2


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (1 + i % 7), s, None) for i, s in enumerate("a" * 600 + "b" * 300 + "c" * 20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = lambda: plan_mix(docs, "source", word_count(F.col("text")), [F.col("doc_id")])
    taken = plan().groupBy("source", "source_size", "target").agg(F.sum(F.col("mix_size") * F.col("copies")).alias("t"))
    for row in taken.collect():
        assert abs(row["t"] - row["target"]) <= 0.05 * row["source_size"] + 7
        assert row["target"] <= 3 * row["source_size"] + 1e-6
    assert sorted(plan().collect()) == sorted(plan().collect())
    assert emit_mix(plan()).count() == plan().agg(F.sum("copies")).first()[0]


def test_shards_hold_every_row_once_in_gapless_slots(spark):
    docs = spark.createDataFrame([(i % 50, "same text", "s", "old") for i in range(1001)], SCHEMA)
    got = shuffle_into_shards(docs, 4, bucket_bytes=5000).collect()
    slots = {s: sorted(r["slot"] for r in got if r["shard"] == s) for s in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted(map(len, slots.values())) == [250, 250, 250, 251]
    assert Counter(r["doc_id"] for r in got) == Counter(i % 50 for i in range(1001))


def test_near_duplicates_agree_with_comparing_all_pairs(spark):
    draw, texts = random.Random(1), []
    for group in range(12):
        base = invented(draw.randint(4, 160), group)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    texts += ["", None, "one", "one", "One two", "one  two"]
    sets = [frozenset(tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))) if (w := (t or "").lower().split())
            else frozenset() for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in near_duplicates(frame(spark, texts), width=3, threshold=90).collect()}
    assert [got[i] for i in range(len(texts))] == [(len(sets[i]), root(i)) for i in range(len(texts))]


def test_one_document_of_each_group_stays(spark):
    base = invented(100)
    texts = [" ".join(base), " ".join([*base[:-1], "other"]), " ".join(invented(100, 9)), None, ""]
    assert sorted(r["doc_id"] for r in keep_one_each(frame(spark, texts)).collect()) == [0, 2, 3, 4]
    assert keep_one_each(spark.createDataFrame(ODD, SCHEMA)).count() == 4
