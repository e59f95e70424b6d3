"""Fingerprints of small texts made up for the tests, compared with exact shingle sets."""

import random

from pyspark.sql import functions as F

from rivulet.llm.fingerprints import as_text, fingerprint_texts, likeness, merge_sketches, shingle_hashes

SCHEMA = "doc_id long, text string, sketch string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], SCHEMA)


def invented(n, seed):
    draw = random.Random(seed)
    return [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]


def shingles(words, width=5):
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()


def test_every_window_has_one_hash(spark):
    texts = [invented(n, n) for n in (1, 4, 5, 6, 300)] + [[], ["a"] * 50]
    df = frame(spark, [" ".join(t) for t in texts]).select("doc_id", F.array_distinct(shingle_hashes(F.col("text"))).alias("h"))
    assert {r["doc_id"]: len(r["h"]) for r in df.collect()} == {i: len(shingles(t)) for i, t in enumerate(texts)}


def test_whole_range_gives_exact_containment(spark):
    long, other = invented(400, 1), invented(300, 2)
    texts = [long, long[100:200], long[:150] + other, other]
    sketched = fingerprint_texts(frame(spark, [" ".join(t) for t in texts]), fraction=1.0)
    pairs = sketched.alias("a").join(sketched.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    for row in pairs.select("a.doc_id", F.col("b.doc_id").alias("other"),
                            likeness(F.col("a.sketch"), F.col("b.sketch")).alias("found")).collect():
        a, b = shingles(texts[row["doc_id"]]), shingles(texts[row["other"]])
        assert row["found"] == len(a & b) / min(len(a), len(b))


def test_fraction_estimates_containment_of_unequal_texts(spark):
    long = invented(20_000, 3)
    texts = [long, long[:1500] + invented(1500, 4)]
    a, b = (r["sketch"] for r in fingerprint_texts(frame(spark, [" ".join(t) for t in texts])).orderBy("doc_id").collect())
    assert abs(len(a) / len(shingles(long)) - 1 / 8) < 0.02
    assert abs(len(set(a) & set(b)) / len(b) - 0.5) < 0.12


def test_merged_sketches_are_those_of_all_texts(spark):
    one, two = invented(900, 5), invented(700, 6)
    sketched = fingerprint_texts(frame(spark, [" ".join(one), " ".join(two)]))
    merged = sketched.agg(merge_sketches(F.col("sketch")).alias("all")).first()["all"]
    assert merged == sorted(set().union(*[r["sketch"] for r in sketched.collect()]))


def test_odd_texts_and_empty_tables(spark):
    texts = [None, "", " \n\t", "one", "one", "one two", "two", "óne\xa0word 这是"]
    df = fingerprint_texts(frame(spark, texts))
    assert df.columns == ["doc_id", "text", "sketch"]
    got = [r["t"] for r in df.orderBy("doc_id").select(as_text(F.col("sketch")).alias("t")).collect()]
    assert got[:3] == ["", "", ""] and got[3] == got[4] and len(set(got[3:])) == 4
    assert all(len(t) == 16 for t in got[3:])
    assert fingerprint_texts(df.limit(0)).count() == 0
    assert df.select(likeness(F.array().cast("array<bigint>"), F.array().cast("array<bigint>"))).first()[0] == 1.0
    assert df.where("doc_id = 3").select(likeness(F.col("sketch"), F.array().cast("array<bigint>"))).first()[0] == 0.0
