"""License notices in texts, found by diagonal voting.

Notices and phrases are templates of words. Every neighbouring word pair of a
text votes, through a join with the templates' pairs, for the diagonal (text
position minus template position) on which a copy of the template would lie. A
full diagonal is an exact copy, whatever lies beside it. The other diagonals of
one copy, as left by added or missing words, are merged, and a merged span is
verified: the word pairs that it has in the template's order must cover enough
of the template, and the name of the license must stand in it unchanged, as one
word more can make it another license.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.words import bind
from rivulet.session import read_table

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``text`` that tells a license; ``name``: its part that no copy may change."""

    label: str
    text: str
    exact: bool = False
    name: str = ""


PHRASES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
)
# Terms that Creative Commons licenses add to attribution.
CREATIVE_COMMONS = (
    ("cc-by", ""),
    ("cc-by-sa", " sharealike"),
    ("cc-by-nd", " noderivatives"),
    ("cc-by-nc", " noncommercial"),
    ("cc-by-nc-sa", " noncommercial sharealike"),
    ("cc-by-nc-nd", " noncommercial noderivatives"),
)
# Opening or operative sentences of widely used licenses.
NOTICES = (
    Template("apache", "licensed under the apache license version 2 0"),
    Template("apache", "you may not use this file except in compliance with the license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
                    " and associated documentation files"),
    Template("mit", "released under the mit license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
                    " provided that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"
                    " general public license as published by the free software foundation", name="gnu general public license"),
    Template("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"
                     " as published by the free software foundation", name="gnu lesser general public license"),
    Template("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license"
                     " as published by the free software foundation", name="gnu affero general public license"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license",
             name="mozilla public license"),
    *[Template(label, f"this work is licensed under a creative commons attribution{terms} 4 0 international license",
               name=f"creative commons attribution{terms} 4 0") for label, terms in CREATIVE_COMMONS],
    # Short forms; "cc by" alone is one of the phrases.
    *[Template(label, label.replace("-", " "), name=label.replace("-", " ")) for label, terms in CREATIVE_COMMONS if terms],
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"
                    " is hereby granted"),
    Template("public-domain", "this is free and unencumbered software released into the public domain"),
)


def find_templates(docs: DataFrame, templates: Sequence[Template], identity: Sequence[str], text: str = "text", *,
                   min_cover: float = 0.8, max_shift: int = 3) -> DataFrame:
    """Where ``templates`` occur in the texts: ``identity``, ``template``, ``label``, ``exact``, ``start``, ``cover``.

    ``template`` is the template's number, ``start`` the word at which the copy
    starts (from 0) and ``cover`` the confirmed share of the template's word
    pairs. ASCII capitals count as small letters. An exact template needs every
    word; others a cover of ``min_cover``, in order, over diagonals at most
    ``max_shift`` apart, with all words of its name together. Null and empty texts hold nothing; rows that agree in ``identity``
    must agree in text and give one set of places. Overlapping places all count.
    """
    spark = docs.sparkSession
    split = [(i, t, t.text.split()) for i, t in enumerate(templates)]
    pairs = spark.createDataFrame(
        [(f"{a} {b}", i, at, len(ws) - 1, t.label, t.exact)
         for i, t, ws in split for at, (a, b) in enumerate(zip(ws, ws[1:], strict=False))],
        "pair string, template int, at int, pairs int, label string, exact boolean")
    votes = pairs.select(F.xxhash64("pair").alias("gram"), "template", "at", "pairs", "label", "exact")
    grams = bind(template_words(text), lambda ws: F.when(F.size(ws) > 1, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(ws) - 1, F.lit(1))),
        lambda i: F.xxhash64(F.concat_ws(" ", F.get(ws, i - 1), F.get(ws, i))))))
    cast = (docs.select(*identity, F.posexplode(grams).alias("word", "gram"))
            # The templates are a fixed list, a few hundred pairs.
            .join(F.broadcast(votes), "gram"))
    copy = [*identity, "template", "label", "exact", "pairs"]
    found = [*identity, "template", "label", "exact", "start", "cover"]
    diagonals = (cast.groupBy(*copy, (F.col("word") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("places")))
    is_full = F.size("places") == F.col("pairs")
    full = diagonals.where(is_full).withColumns({"start": F.col("diagonal"), "cover": F.lit(1.0)}).select(*found)
    # The places in its template whose word pairs make up a name.
    names = F.create_map(*[c for i, t, _ in split for c in (F.lit(i), F.array(*map(F.lit, _name_places(t))).cast("array<int>"))])
    # A diagonal starts a new copy unless it lies close to the one before it.
    along = Window.partitionBy(*identity, "template").orderBy("diagonal")
    merged = (diagonals.where(~F.col("exact") & ~is_full)
              .withColumn("opens", F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > max_shift, F.lit(True)))
              .withColumn("copy", F.sum(F.col("opens").cast("int")).over(along))
              .groupBy(*copy, "copy")
              .agg(F.max(F.size(F.array_except(names[F.col("template")], "places")) == 0).alias("named"), F.flatten(F.collect_list(F.transform("places", lambda at: F.struct(
                  (F.col("diagonal") + at).alias("word"), (-at).alias("back"))))).alias("votes")))
    enough = F.col("pairs") * min_cover
    near = (merged.where(F.col("named") & (F.size("votes") >= enough)).withColumn("run", _longest_run(F.col("votes")))
            .withColumns({"start": F.col("run.start"), "cover": F.col("run.size") / F.col("pairs")})
            .where(F.col("cover") >= min_cover).select(*found))
    return full.unionByName(near)


def _name_places(template: Template) -> list[int]:
    """Where in the template the word pairs of its name start."""
    name, every = template.name.split(), template.text.split()
    if not name:
        return []
    start = next(i for i in range(len(every)) if every[i:i + len(name)] == name)
    return list(range(start, start + len(name) - 1))


def _longest_run(votes: Column) -> Column:
    """``size`` and ``start`` (its first word) of the longest run of votes that rises in the text and in the template.

    Votes hold ``word`` and ``back``, minus the place in the template: those of
    one word come with falling places, so that a run takes one of them at most.
    """
    def extend(runs: Column, vote: Column) -> Column:
        before = F.array_max(F.filter(runs, lambda run: run["back"] > vote["back"]))
        return F.concat(runs, F.array(F.struct(
            (F.coalesce(before["size"], F.lit(0)) + 1).alias("size"),
            F.coalesce(before["start"], vote["word"]).alias("start"), vote["back"].alias("back"))))
    return F.array_max(F.aggregate(
        F.sort_array(votes), F.array().cast("array<struct<size:int,start:int,back:int>>"), extend))


def template_words(text: str):
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License findings of every document.

    Returns ``key``, ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start),
    ``base_labels``, ``labels`` (phrases and notices) and ``score``, the best
    cover. Without findings the labels are empty and the score is 0. Null keys
    and repeated rows each keep their own output row.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    places = find_templates(rows.select("key", "hash", "text"), [*PHRASES, *NOTICES], ["key", "hash"])
    labels = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    found = places.groupBy("key", "hash").agg(
        F.count(F.when(F.col("exact"), 1)).alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"),
        F.max("cover").alias("score"))
    found = found.withColumnsRenamed({"key": "k", "hash": "h"})
    counted = rows.select("key", "hash", F.size(template_words("text")).cast("long").alias("n_words"))
    return (counted.join(found, F.col("key").eqNullSafe(F.col("k")) & F.col("hash").eqNullSafe(F.col("h")), "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
