"""From raw documents to token ids: rate, group near copies, cut repeats, drop leaked benchmarks, encode.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the
last return the columns of ``docs``.  ``run`` writes every stage's result to
the shared checkpoint folder and hands it to the next one.  Ids may be repeated
or missing: stages that drop rows know them by a hash of their id and text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bimarts.llm import quality
from bimarts.llm.jobs import grades, read
from bimarts.llm.leaks import find_leaks
from bimarts.llm.pieces import encode
from bimarts.llm.repeats import drop_repeats
from bimarts.llm.simhash import near_duplicates
from bimarts.llm.text import stored


def apart(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text packed into one, so that none can clash with those of a stage."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def restored(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows that ``apart`` packed."""
    return kept.select([F.col(c) if c in ("doc_id", "text") else F.col(f"_others.`{c}`").alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than toxic or of low quality."""
    model = quality.fit(docs, grades(spark, sf_dir))
    return restored(quality.rate(apart(docs), model).filter("p_top >= 0.5"), docs)


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key``, which only rows of the same id and text share."""
    return apart(docs).withColumn("row_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of near copies."""
    keyed = with_row_key(docs)
    rows = stored(keyed.groupBy("row_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("times")), "row-keys")
    groups = near_duplicates(keyed, shingle=3, distance=2, key="row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("smallest")
    chosen = stored(groups.join(rows, "row_key").groupBy("component_id").agg(smallest).select("smallest.row_key"), "chosen")
    # Written down, both lists have a known size: Spark broadcasts them while they are small, and the texts stay in place.
    copies = stored(rows.join(chosen, "row_key", "left_anti").select("row_key"), "copies")
    repeated = stored(rows.filter("times > 1").join(chosen, "row_key", "left_semi").select("row_key"), "repeated-rows")
    kept = keyed.join(copies, "row_key", "left_anti")
    once = kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key", "doc_id", "text"])
    return restored(kept.join(repeated, "row_key", "left_anti").union(once), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 35 or more words that occur more than once."""
    kept = restored(drop_repeats(apart(docs), window=35), docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item stands."""
    keyed = with_row_key(docs)
    found = find_leaks(keyed.select(F.col("row_key").alias("doc_id"), "text"), read(spark, sf_dir, "benchmark"))
    leaks = stored(found.select(F.col("doc_id").alias("row_key")).distinct(), "leaking-documents")
    return restored(keyed.join(leaks, "row_key", "left_anti"), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their texts; the model is in TOKENIZER_DIR."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_copy),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
