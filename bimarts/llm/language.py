"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed three-byte sequences, scaled to length
one; all that stands between letters counts as one blank.  The labelled texts of each language are clustered, so that prose, lists
and shouted text of one language can each have a centroid.  A text gets the
language of the centroid with the largest cosine, and is rejected if it lies
further from it than the labelled texts did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bimarts.llm.text import text_chunks

BUCKETS = 4096
ROWS_AT_ONCE = 256
# Bytes that are neither ASCII letters nor part of a character beyond ASCII become blanks.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def counts(texts: list[bytes]) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in each text; A-Z count as lower case."""
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for i, t in enumerate(texts):
        b = np.frombuffer(b" ".join([b"", *t.lower().translate(_LETTERS).split(), b""]), np.uint8).astype(np.uint32)
        if len(b) < 3:
            continue
        grams = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        out[i] = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)
    return out


def vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts(texts)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids of length one, by k-means under the cosine; each starts at the point furthest from the others."""
    chosen = [points.mean(0)]
    while len(chosen) < min(k, len(points)):
        chosen.append(points[np.argmin((points @ np.stack(chosen).T).max(1))])
    centroids = np.stack(chosen)
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(1)
        sums = np.stack([points[nearest == c].sum(0) for c in range(len(centroids))])
        sums = sums[np.bincount(nearest, minlength=len(centroids)) > 0]
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def fit(labelled: DataFrame, per_language: int = 400, centroids: int = 4, key: str = "doc_id") -> dict:
    """Learn centroids from ``text`` and ``lang``.

    At most ``per_language`` texts of each language are used, those with the
    smallest hash of their id, so the sample is spread over the table and the
    same on every run.  NULL or empty texts and NULL languages teach nothing;
    a model that learned nothing takes every text for ``und``.
    """
    usable = labelled.filter("lang is not null and text is not null and text != ''")
    ids = usable.select(key, "lang", F.pmod(F.hash(key), F.lit(256)).alias("_share"))
    # First within 256 shares of each language, so that no task gets more than a few rows of every task.
    for groups in (["lang", "_share"], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.xxhash64(key), key)
        ids = ids.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= per_language)
    sample = usable.select(key, "text").join(F.broadcast(ids.select(key, "lang")), key).select("lang", "text").collect()
    if not sample:
        return {"idf": np.zeros(BUCKETS), "names": [], "centres": np.zeros((0, BUCKETS)), "floors": np.zeros(0)}
    texts = [r.text.encode() for r in sample]
    seen = sum((counts(texts[i : i + ROWS_AT_ONCE]) > 0).sum(0) for i in range(0, len(texts), ROWS_AT_ONCE))
    idf = np.log((1 + len(texts)) / (1 + seen)).astype(np.float32) + np.float32(0.1)
    points = np.concatenate([vectors(texts[i : i + ROWS_AT_ONCE], idf) for i in range(0, len(texts), ROWS_AT_ONCE)])
    names, centres, floors = [], [], []
    languages = np.array([r.lang for r in sample])
    for language in sorted(set(languages)):
        own = points[languages == language]
        found = cluster(own, centroids)
        cosines = own @ found.T
        for c, centre in enumerate(found):
            members = cosines[cosines.argmax(1) == c, c]
            names.append(str(language))
            centres.append(centre)
            floors.append(float(np.quantile(members, 0.01)) * 0.5 if len(members) else 0.0)
    return {"idf": idf, "names": names, "centres": np.stack(centres), "floors": np.array(floors)}


def predict(docs: DataFrame, model: dict, key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``accepted`` for every row of ``docs``.

    A NULL text, or one without any letter, is ``und`` with the score 0 and is
    not accepted.  ``accepted`` is false for a text that is further from its
    centroid than half of what 99% of the labelled texts reach.  Equal
    distances go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model["names"], "und"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, letter = shared.value, regex.compile(r"\p{L}")
        for chunk, texts in text_chunks(batches):
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            worded = np.flatnonzero([len(names) > 1 and bool(letter.search(t.decode())) for t in texts])
            for first in range(0, len(worded), ROWS_AT_ONCE):
                rows = worded[first : first + ROWS_AT_ONCE]
                cosines = vectors([texts[i] for i in rows], known["idf"]) @ known["centres"].T
                best[rows], score[rows] = cosines.argmax(1), np.clip(cosines.max(1), 0, 1)
            accepted = (best < len(names) - 1) & (score >= np.append(known["floors"], 0)[best])
            values = [chunk.column("doc_id"), pa.array(names[best].tolist()), pa.array(score), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(values, ["doc_id", "lang_pred", "score", "accepted"])

    rows = docs.selectExpr(f"cast(`{key}` as long) as doc_id", "cast(text as string) as text")
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")
