"""Importance resampling: draw the documents whose words are likelier in a target text collection.

A feature is a run of words; its bucket is the CRC-32 of its bytes.  How much
likelier a bucket is in the target than in the documents is its gain, and a
document's weight is the mean gain of its features.  Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement, each
with a chance that grows with its weight.

The CRCs of a chunk of text are computed together: its distinct features are
grouped by length into byte matrices, and every matrix is folded into the
checksums one column at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bimarts.llm.text import WORD_BYTES, find_words, stored, text_chunks

# A matrix of a few very long words would have too many columns; the standard library folds these one by one.
LONGEST_COLUMN = 64


def _crc_table() -> np.ndarray:
    """What each value of a byte does to a CRC-32: eight divisions by its polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def crc32(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The CRC-32 of every piece of ``data``; piece ``i`` lies between ``offsets[i]`` and ``offsets[i + 1]``."""
    lengths = np.diff(offsets)
    found = np.zeros(len(lengths), np.uint32)
    order = np.argsort(lengths, kind="stable")
    limits = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for first, last in zip(limits[:-1], limits[1:]):
        rows = order[first:last]
        length = lengths[rows[0]]
        if length > LONGEST_COLUMN:
            found[rows] = [zlib.crc32(data[offsets[r] : offsets[r + 1]]) for r in rows]
            continue
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in data[offsets[rows] + np.arange(length)[:, None]]:
            crc = CRC_TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
        found[rows] = ~crc
    return found


def feature_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, how many features each text has, and how many words."""
    data, starts, ends, words = find_words([t.lower() for t in texts], WORD_BYTES)
    lengths = ends - starts
    # The words again, each followed by one space, so that a run of words is one piece of bytes.
    places = np.cumsum(lengths + 1) - lengths - 1
    spaced = np.full(int((lengths + 1).sum()), 0x20, np.uint8)
    spaced[np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)), lengths)] = data[WORD_BYTES[data]]
    left = np.repeat(np.cumsum(words), words) - np.arange(len(starts))
    first, last = [], []
    for run in range(1, longest + 1):
        begins = np.flatnonzero(left >= run)
        first.append(begins)
        last.append(begins + run - 1)
    first, last = np.concatenate(first), np.concatenate(last)
    sizes = places[last] + lengths[last] - places[first]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    pieces = spaced[np.arange(offsets[-1]) + np.repeat(places[first] - offsets[:-1], sizes)]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(pieces)]
    distinct = pa.Array.from_buffers(pa.large_binary(), len(first), buffers).dictionary_encode()
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(len(texts), np.int64), words
    _, bounds, content = distinct.dictionary.buffers()
    bounds = np.frombuffer(bounds, np.int64)[: len(distinct.dictionary) + 1]
    own = (crc32(np.frombuffer(content, np.uint8), bounds) % buckets).astype(np.int64)[distinct.indices.to_numpy()]
    row = np.repeat(np.arange(len(texts)), words)[first]
    return own[np.argsort(row, kind="stable")], np.bincount(row, minlength=len(texts)), words


def bucket_counts(rows: DataFrame, longest: int, buckets: int, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; every task sends one number per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, texts in text_chunks(batches, text):
            total += np.bincount(feature_buckets(texts, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = rows.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, every count plus one."""
    size = len(source)
    likelier = (target + 1.0) * (source.sum() + size) / ((source + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: int = 2024,
    key: str = "doc_id",
) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``least_words`` words, by their likeness to ``target``.

    Both tables have a column ``text``; only A to Z are lower-cased.  Features
    are all runs of 1 to ``longest`` words, repeats counted.  Returns one row per
    document: ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``, which counts from 1 in the order of the draw and is NULL for
    documents not drawn.  Equal scores rank by the smaller key.  The noise of a
    document depends on ``seed`` and its key alone, so a repeated run draws the
    same documents.

    A NULL text has no words and weight 0; a NULL key gets the noise of an empty
    one.  Rows with the same key are drawn one by one.  An empty target prefers
    what is rare in the documents.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            own, counts, words = feature_buckets(texts, longest, buckets)
            sums = np.diff(np.concatenate([[0], np.cumsum(shared.value[own])])[np.concatenate([[0], np.cumsum(counts)])])
            columns = [pa.array(x.astype(np.int64)) for x in (words, counts, sums // np.maximum(counts, 1))]
            yield pa.RecordBatch.from_arrays([chunk.column("key"), *columns], ["key", "n_words", "n_features", "weight"])

    keyed = docs.select(F.col(key).alias("key"), "text")
    weighed = keyed.mapInArrow(run, f"key {keyed.schema['key'].dataType.simpleString()}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    rated = stored(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")
    return _ranked(rated, percent, least_words).withColumnRenamed("key", key)


def _ranked(rated: DataFrame, percent: int, least_words: int) -> DataFrame:
    """``rated`` with the rank of the drawn rows.

    Scores are whole numbers of a narrow range, whatever the number of documents.  Counting the rows of each
    score gives the places that they take, so that only rows of the same score have to be put in order.
    """
    eligible = F.col("n_words") >= least_words
    counts = rated.filter(eligible).groupBy("score").count().toPandas().sort_values("score", ascending=False)
    drawn = int(counts["count"].sum()) * percent // 100
    counts["before"] = counts["count"].cumsum() - counts["count"]
    counts = counts[counts["before"] < drawn]
    unranked = rated.withColumn("rank", F.lit(None).cast("long"))
    if not len(counts):
        return unranked
    high = eligible & (F.col("score") >= int(counts["score"].min()))
    places = F.broadcast(rated.sparkSession.createDataFrame(counts[["score", "before"]]))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("key"))
    ranked = rated.filter(high).join(places, "score").withColumn("rank", F.when(rank <= drawn, rank).cast("long"))
    return unranked.filter(~high).unionByName(ranked.select(unranked.columns))
