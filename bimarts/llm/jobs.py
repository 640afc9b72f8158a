"""Runnable jobs of the training-data operators: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bimarts.llm import language, quality
from bimarts.llm.leaks import find_leaks
from bimarts.llm.licences import scan_licences
from bimarts.llm.nearest import top_k
from bimarts.llm.neighbours import nearest
from bimarts.llm.pieces import encode
from bimarts.llm.repeats import drop_repeats
from bimarts.llm.resample import resample
from bimarts.llm.simhash import near_duplicates
from bimarts.llm.text import stored
from bimarts.llm.turns import audit, digests, repair
from bimarts.llm.webpages import main_text


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 or more words that occur twice anywhere, as counts and a digest."""
    kept = drop_repeats(read(spark, data_dir, "documents").select("doc_id", "text"), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints of 3-word shingles that differ in at most two bits."""
    found = near_duplicates(read(spark, data_dir, "documents"), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in a document, up to a fifth of their words substituted."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, the five others of the largest inner product, in whole 256ths."""
    # floor() makes numbers of NaN and infinity, so these become NULL first.
    whole = "transform(embedding, x -> if(abs(x) < double('infinity'), cast(floor(256 * cast(x as double)) as double), null))"
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.expr(whole).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def piece_encoding(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents in SentencePiece ids and back, as counts and digests; the model is in TOKENIZER_DIR."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = encode(read(spark, data_dir, "documents").select("doc_id", "text"), model, decoded="decoded")
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest are marked ``held_out``."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = language.predict(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grade of every labelled document: 0 toxic, 1 of low quality, 2 good, NULL if the labels do not tell."""
    grade = F.expr("case when toxic = 1 then 0 when quality = 0 then 1 when quality = 1 then 2 end")
    return read(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected grade of every document, the chance that it is good, and whether it is selected."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit(docs, grades(spark, data_dir))
    return quality.rate(docs.select("doc_id", "text"), model).select(
        "doc_id", "expected_grade", "p_top", (F.col("p_top") >= 0.5).alias("selected")
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its number of characters."""
    found = main_text(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    drawn = resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def nearest_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, the five others of the largest cosine, found by hashing."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def conversation_repair(turns: DataFrame, named: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns, for every conversation of ``named``.

    Conversations without a turn have no faults, no edits and the digest of an empty text.
    """
    audits = stored(audit(turns), "conversation-audits")
    hashed = digests(repair(turns, audits))
    counts = [c for c in audits.columns if c not in ("conv_id", "audit")]
    # One aggregate brings the three together; a conversation has one row of its own in each.
    parts = named.select("conv_id").distinct().unionByName(audits, allowMissingColumns=True).unionByName(hashed, allowMissingColumns=True)
    return parts.groupBy("conv_id").agg(
        *[F.coalesce(F.max(c), F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
