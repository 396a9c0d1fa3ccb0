"""From raw documents to training data: language, repeated lines, near duplicates, source mix, piece ids.

Each stage takes (spark, docs, data_dir), works on all documents that the stage
before has kept, and returns documents again; the last one returns piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelake.llm import language, line_runs, mixing, near_duplicates, segmentation
from audiencelake.llm.common import read_table, written
from audiencelake.llm.pieces import Pieces, default_vocabulary


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language is recognised; texts without a letter go. ``lang`` is filled in where it is missing.

    If no document has a ``lang``, there is nothing to learn from: all texts with a letter stay, and ``lang`` stays NULL.
    """
    model = language.train(docs, Pieces.load(default_vocabulary()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, model).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many share; those with nothing left go."""
    out = line_runs.drop_repeated_lines(docs)
    return out.where((F.col("n_dropped") == 0) | (F.length("text") > 0)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Of rows that repeat an id and its text, one stays.

    Rows without an id all stay.
    """
    groups = near_duplicates.near_duplicates(docs).where("doc_id != component_id")
    left = docs.join(groups.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("_rows")).where("_rows > 1 AND doc_id IS NOT NULL").select("doc_id")
    again = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(again)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; a document taken twice has two rows."""
    taken = mixing.mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("_id"), "copies")
    joined = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(docs.columns)


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each row's piece ids, next best segmentations and proof that they decode to the text."""
    return segmentation.segment_texts(docs, Pieces.load(default_vocabulary()))


STAGES = [
    ("language", known_language),
    ("line deduplication", fresh_lines),
    ("near duplicates", one_of_each),
    ("source mixing", source_mix),
    ("piece encoding", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
