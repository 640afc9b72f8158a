"""A graded quality classifier: ordinal regression on hashed text with ordered thresholds.

Every text has one score, the sum of the weights of its distinct features.
Thresholds on that score part the grades: the chance of a grade above ``g`` is
the logistic function of the score minus threshold ``g``.  All grades share the
weights, so a text that is clearly worse than grade 1 counts as further from
grade 2, too.  The chance of the top grade selects texts; the expected grade
ranks them.

Features are words, their beginnings, runs of symbols, and how much of the text is upper case,
symbols or repetition, each in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bimarts.llm.text import NOT_SPACE, WORD_BYTES, find_words, hash_words, mix, text_chunks

FEATURE_BITS = 18
STEPS = 8
# Word beginnings of so many bytes are features, too, so that a word counts in all its forms.
STEMS = (5, 7)
_UPPER = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_SYMBOL = NOT_SPACE & ~WORD_BYTES & ~_UPPER


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed features of all texts end to end, and how many each text has."""
    lower = [t.lower() for t in texts]
    rows, values = [], []
    shares = np.zeros((len(texts), 3))
    for kind, inside in enumerate((WORD_BYTES, _SYMBOL)):
        data, starts, ends, counts = find_words(lower, inside)
        row = np.repeat(np.arange(len(texts)), counts)
        values.append(mix(hash_words(data, starts, ends) + np.uint64(kind)) >> np.uint64(64 - FEATURE_BITS))
        rows.append(row)
        for size in STEMS if kind == 0 else ():
            longer = ends - starts > size
            stems = hash_words(data, starts[longer], starts[longer] + size)
            values.append(mix(stems + np.uint64(100 + size)) >> np.uint64(64 - FEATURE_BITS))
            rows.append(row[longer])
        shares[:, kind] = np.bincount(row, ends - starts, len(texts))
    length = np.maximum(np.array([len(t) for t in texts]), 1)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    upper = np.add.reduceat(_UPPER[data].astype(np.int64), np.cumsum(length_of(texts)) - length_of(texts))
    pairs = np.unique((rows[0] << FEATURE_BITS) + values[0].astype(np.int64))
    words = np.bincount(rows[0], minlength=len(texts))
    fresh = np.bincount(pairs >> FEATURE_BITS, minlength=len(texts)) / np.maximum(words, 1)
    summary = np.stack([upper / length, shares[:, 1] / length, np.minimum(1, fresh * np.sqrt(np.maximum(words, 1) / 50))], axis=1)
    steps = np.minimum(summary * STEPS, STEPS - 1).astype(np.uint64) + np.arange(3, dtype=np.uint64) * np.uint64(STEPS)
    values.append((mix(steps + np.uint64(1)) >> np.uint64(64 - FEATURE_BITS)).ravel())
    rows.append(np.repeat(np.arange(len(texts)), 3))
    both = np.unique((np.concatenate(rows) << FEATURE_BITS) + np.concatenate(values).astype(np.int64))
    return both & ((1 << FEATURE_BITS) - 1), np.bincount(both >> FEATURE_BITS, minlength=len(texts))


def length_of(texts: list[bytes]) -> np.ndarray:
    return np.array([len(t) + 1 for t in texts])


def fit(
    docs: DataFrame,
    grades: DataFrame,
    sample: int = 12_000,
    support: int = 5,
    telling: float = 3.0,
    rounds: int = 300,
    shrink: float = 3e-4,
    key: str = "doc_id",
) -> dict:
    """Learn weights and thresholds from the ``text`` of ``docs`` and the whole-number ``grade`` of ``grades`` (0 is worst).

    At most ``sample`` grades are used, those with the smallest hash of their
    id; only these are sent to the texts, which stay where they are.  A
    feature gets a weight if ``support`` of them have it and their mean grade
    is ``telling`` standard errors from the mean of all; otherwise the many
    words of a long text would outweigh the few that matter.  Rows without a
    grade teach nothing; a NULL text is an empty one.  Without any graded text,
    every text gets an even chance of the top grade.
    """
    usable = grades.filter("grade is not null").select(key, "grade")
    chosen = usable.orderBy(F.xxhash64(key), key, "grade").limit(sample)
    rows = docs.select(key, "text").join(F.broadcast(chosen), key).selectExpr("cast(grade as int) as grade", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            values, counts = features(texts)
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            own = pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([chunk.column("grade"), own], ["grade", "features"])

    found = rows.mapInArrow(run, "grade int, features array<int>").toArrow()
    if not found.num_rows:
        return {"weights": np.zeros(1 << FEATURE_BITS, np.float32), "thresholds": np.zeros(1)}
    grade = found.column("grade").to_numpy()
    lists = found.column("features").combine_chunks()
    counts, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(grade)), counts)
    times = np.bincount(values, minlength=1 << FEATURE_BITS)
    apart = np.abs(np.bincount(values, (grade - grade.mean())[row], 1 << FEATURE_BITS))
    kept = ((times >= support) & (apart >= telling * grade.std() * np.sqrt(times)))[values]
    names, place = np.unique(values[kept], return_inverse=True)
    weights, thresholds = ordinal_regression(row[kept], place, grade, len(names), rounds, shrink)
    all_weights = np.zeros(1 << FEATURE_BITS, np.float32)
    all_weights[names] = weights
    return {"weights": all_weights, "thresholds": thresholds}


def ordinal_regression(row, feature, grade, n_features, rounds, shrink) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of a cumulative-link model, by Adam on the mean log-likelihood."""
    top, n = max(1, int(grade.max())), len(grade)
    above = [(grade > g).mean() for g in range(top)]
    # The first parameters are the weights, then the first threshold, then the logarithms of the gaps between them.
    start = -np.log(np.clip(above, 1e-3, 1 - 1e-3) / (1 - np.clip(above, 1e-3, 1 - 1e-3)))
    values = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        weights, thresholds = values[:n_features], np.cumsum(np.append(values[n_features], np.exp(values[n_features + 1 :])))
        score = np.bincount(row, weights[feature], n)
        reach = np.concatenate([np.ones((n, 1)), logistic(score[:, None] - thresholds), np.zeros((n, 1))], axis=1)
        own, higher = reach[np.arange(n), grade], reach[np.arange(n), grade + 1]
        chance = np.maximum(own - higher, 1e-9)
        up, down = own * (1 - own) / chance, higher * (1 - higher) / chance
        pull = np.bincount(feature, ((up - down) / n)[row], n_features) - shrink * weights
        edges = np.bincount(grade, -up / n, top + 1)[1:] + np.bincount(grade, down / n, top + 1)[:top]
        later = np.cumsum(edges[::-1])[::-1]
        gradient = np.concatenate([pull, later[:1], later[1:] * np.exp(values[n_features + 1 :])])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:n_features], np.cumsum(np.append(values[n_features], np.exp(values[n_features + 1 :])))


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def rate(docs: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``p_top``, the chance of the highest grade.

    Every row gets both; a NULL text is rated as an empty one.  All other
    columns and repeated rows stay as they are; columns that already have one
    of the new names are replaced.
    """
    docs = docs.drop("expected_grade", "p_top")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for chunk, texts in text_chunks(batches, text):
            values, counts = features(texts)
            score = np.bincount(np.repeat(np.arange(len(texts)), counts), known["weights"][values], len(texts))
            reach = logistic(score[:, None] - known["thresholds"])
            columns = [*chunk.columns, pa.array(reach.sum(1)), pa.array(reach[:, -1])]
            yield pa.RecordBatch.from_arrays(columns, [*chunk.schema.names, "expected_grade", "p_top"])

    added = [T.StructField(c, T.DoubleType()) for c in ("expected_grade", "p_top")]
    return docs.mapInArrow(run, T.StructType(docs.schema.fields + added))
