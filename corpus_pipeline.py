"""From raw documents to training tokens, in stages that each write a table.

Toxic documents go, repeated lines go, one document of every near-duplicate
group stays, the sources are mixed to their target weights, and what is left is
encoded. A stage reads the table that the stage before it wrote, so a run can
lose executors without starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.line_dedup import dedup_lines
from rivulet.llm.mixing import emit_mix, plan_mix
from rivulet.llm.pieces import encode_texts, ship_model
from rivulet.llm.shingle_join import keep_one_each
from rivulet.llm.toxicity import score_toxicity, train_toxicity
from rivulet.llm.words import word_count
from rivulet.session import read_table, store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half, with a model of the labelled ones."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where(F.col("toxicity") < 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; a document that only had such lines goes."""
    cleaned = dedup_lines(docs).where((F.col("removed_lines") == 0) | (word_count(F.col("text")) > 0))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word shingles."""
    return keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's weight asks for."""
    planned = plan_mix(docs, "source", word_count(F.col("text")), [F.col("doc_id"), F.col("text")])
    return emit_mix(planned).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the piece ids of their best segmentation."""
    return encode_texts(docs, ship_model(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
