"""Approximate nearest neighbours by cosine with cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times)
turns a vector; the signed axis that it then points to most is its bucket.
Several tables do so with different signs.  A query visits the buckets of all
tables in the order of how nearly it points to their axes, and every vector
found there is compared exactly.

How many buckets that takes depends on the data: few for vectors in clusters,
many for vectors without structure.  It is therefore measured: a small sample
of vectors is compared with all others, and the queries visit as many buckets
as the sample needed for the wanted recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bimarts.llm.text import stored

# A task of the search holds at most about so many queries, and reads about so many vectors.
PART_QUERIES = 4096
PART_VECTORS = 1 << 18
# Numbers held at a time while a chunk of vectors is compared or turned.
CHUNK_NUMBERS = 1 << 21
# A second axis is looked for among so many that a query points to most.
NEAR_AXES = 64


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors after the pseudo-rotation of one table, filled up to a power of two components."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size)) / np.sqrt(size)
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    for flips in signs:
        out *= flips
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
    return out


def buckets_of(vectors: np.ndarray, tables: int, axes: int) -> np.ndarray:
    """The bucket of every unit vector in each table, as numbers that no two tables or vector lengths share."""
    found = np.zeros((len(vectors), tables), np.int64)
    for table in range(tables):
        for axis in range(axes):
            out = turned(vectors, table * 2 + axis)
            nearest = np.abs(out).argmax(1)
            nearest += out.shape[1] * (out[np.arange(len(out)), nearest] < 0)
            found[:, table] = found[:, table] * 2 * out.shape[1] + nearest
    return found + _first_bucket(vectors.shape[1], np.arange(tables))


def _first_bucket(dims: int, table: np.ndarray) -> np.ndarray:
    return (dims << 40) + (table << 34)


def buckets_near(vectors: np.ndarray, tables: int, axes: int, most: int | None = None) -> np.ndarray:
    """The buckets of all tables in the order in which each unit vector visits them, the first ``most`` of them."""
    scores, names = [], []
    for table in range(tables):
        score, name = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), np.int64)
        for axis in range(axes):
            out = turned(vectors, table * 2 + axis)
            both = np.concatenate([out, -out], axis=1)
            near = np.argsort(-both, axis=1, kind="stable")[:, : both.shape[1] if axes == 1 else NEAR_AXES]
            lag = np.take_along_axis(both, near, 1)
            lag = (lag[:, :1] - lag) ** 2
            score = (score[:, :, None] + lag[:, None, :]).reshape(len(vectors), -1)
            name = (name[:, :, None] * both.shape[1] + near[:, None, :]).reshape(len(vectors), -1)
        scores.append(score)
        names.append(name + _first_bucket(vectors.shape[1], np.int64(table)))
    order = np.argsort(np.concatenate(scores, axis=1), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(np.concatenate(names, axis=1), order, 1)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors of one length and query marks, in chunks of bounded size."""
    for batch in batches:
        ids, dims, marks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "dims", "is_query"))
        for size in np.unique(dims).tolist():
            own = np.flatnonzero(dims == size)
            for first in range(0, len(own), max(1, CHUNK_NUMBERS // size // 4)):
                rows = own[first : first + max(1, CHUNK_NUMBERS // size // 4)]
                yield ids[rows], batch.column("vector").take(pa.array(rows)).flatten().to_numpy().reshape(-1, size), marks[rows]


def lengths_of(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return np.sqrt((vectors * vectors).sum(1))


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / lengths_of(vectors)[:, None]


def few_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows without those of which ``most`` equal vectors have smaller ids: these are nobody's nearest."""
    whole = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel()
    group = np.unique(whole, return_inverse=True)[1]
    order = np.lexsort([ids, group])
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return np.sort(order[place < most])


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, floor: np.ndarray):
    """Pairs of query and vector whose cosine may be among the query's ``k`` best and reaches its ``floor``."""
    near = units(queries) @ units(vectors).T
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(near, -k, axis=1)[:, -k] if near.shape[1] > k else np.full(len(near), -2.0)
    # Products of matrices may differ in their last digits between equal vectors; the cosines below do not.
    query, found = np.nonzero(near >= np.maximum(np.maximum(least, floor) - 1e-12, -2.0)[:, None])
    a, b = queries[query].astype(np.float64), vectors[found].astype(np.float64)
    return query, ids[found], (a * b).sum(1) / (lengths_of(a) * lengths_of(b)), found


def first_k(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The rows of the ``k`` highest scores of each query, equal ones by id."""
    order = np.lexsort([ids, -scores, query])
    starts = np.flatnonzero(np.diff(query[order], prepend=-1))
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order))) < k]


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    recall: float = 0.95,
    tables: int = 4,
    sample: int = 256,
    axes: int = 1,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors of the largest cosine found for each query.

    Rows for which ``is_query`` holds are searched for among all rows but
    themselves.  Returns ``query_id``, ``rank`` (from 1), the found id as ``vec_id``
    and ``score``, the exact cosine in double precision; equal scores rank by the
    smaller id.  ``recall`` is the share of true neighbours to find, measured on
    ``sample`` vectors.  ``axes`` (1 or 2) sets how finely the buckets are split:
    two suit many millions of vectors in clusters.  Tables of every size are searched
    in the same way unless the caller asks for another.

    A vector that is NULL, all zero, or has a NULL or non-finite component takes
    no part, nor does a row without an id.  Vectors of different lengths are not
    compared.  Rows that repeat an id count as one when found.
    """
    usable = F.col(key).isNotNull() & F.expr(
        f"forall(`{vector}`, x -> x is not null and abs(x) < double('infinity')) and exists(`{vector}`, x -> x != 0)"
    )
    rows = vectors.filter(usable).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("dims"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    plan = _measure(rows, k, recall, tables, sample, axes)
    plan["queries"] = _visited(rows, plan)
    shared = rows.sparkSession.sparkContext.broadcast(plan)
    schema = "bucket long, part long, is_vector boolean, id long, dims int, vector binary"
    sent = rows.mapInArrow(lambda batches: _spread(batches, shared.value), schema)
    ordered = sent.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "is_vector")
    numbers = np.float32 if vectors.schema[vector].dataType.elementType.typeName() == "float" else np.float64
    found = ordered.mapInArrow(lambda batches: _search(batches, k, numbers), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # A vector may be found once in every table.
    few = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k * tables)
    ranked = few.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _measure(rows: DataFrame, k: int, recall: float, tables: int, sample: int, axes: int) -> dict:
    """How many buckets a query has to visit, and how many vectors each bucket holds."""
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "vector", "dims").toPandas()
    groups = {int(d): (g["id"].to_numpy(), np.array(g["vector"].tolist(), np.float64)) for d, g in chosen.groupby("dims")}
    shared = rows.sparkSession.sparkContext.broadcast(groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, counts = {}, {}
        for ids, vectors, _ in _matrices(batches):
            own = buckets_of(units(vectors), tables, axes)
            for bucket, n in zip(*np.unique(own, return_counts=True)):
                counts[bucket] = counts.get(bucket, 0) + n
            sample_ids, samples = shared.value.get(vectors.shape[1], (np.zeros(0, np.int64), None))
            if len(sample_ids):
                query, found, scores, place = best_of(sample_ids, samples, ids, vectors, k, np.full(len(samples), -2.0))
                new = [sample_ids[query], found, scores, own[place]]
                held = best.get(vectors.shape[1])
                held = [np.concatenate(x) for x in zip(held, new)] if held else new
                best[vectors.shape[1]] = [x[first_k(held[0], held[1], held[2], k)] for x in held]
        for query, found, scores, own in best.values():
            columns = [pa.array(query), pa.array(found), pa.array(scores), pa.array(own.tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["sample", "id", "score", "buckets"])
        columns = [pa.nulls(len(counts), pa.int64()), pa.array(list(counts), pa.int64()),
                   pa.array(list(counts.values()), pa.float64()), pa.nulls(len(counts), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["sample", "id", "score", "buckets"])

    found = stored(rows.mapInArrow(run, "sample long, id long, score double, buckets array<long>"), "sampled-neighbours")
    counts = found.filter("sample is null").groupBy("id").agg(F.sum("score").alias("n")).toPandas().sort_values("id")
    best = Window.partitionBy("sample").orderBy(F.desc("score"), "id")
    true = found.filter("sample is not null").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).toPandas()
    visits = []
    for ids, samples in groups.values():
        order = dict(zip(ids.tolist(), buckets_near(units(samples), tables, axes)))
        for name, own in zip(true["sample"], true["buckets"]):
            if name in order:
                places = np.flatnonzero(np.isin(order[name], own))
                visits.append(int(places[0]) + 1 if len(places) else order[name].size)
    # Some of the allowed misses are kept back, as many as chance may hide in a sample of this size.
    allowed = (1 - recall) * len(visits)
    misses = max(0, int(allowed - np.sqrt(allowed)))
    return {"tables": tables, "axes": axes, "copies": k + 1, "visits": sorted(visits)[-1 - misses] if visits else 1,
            "vectors": (counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.float64))}


def _visited(rows: DataFrame, plan: dict) -> tuple[np.ndarray, np.ndarray]:
    """How many queries visit each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors, _ in _matrices(batches):
            near = buckets_near(units(vectors), plan["tables"], plan["axes"], plan["visits"])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(near, return_counts=True)], ["bucket", "n"])

    found = rows.filter("is_query").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = found.toPandas().sort_values("bucket")
    return found["bucket"].to_numpy(np.int64), found["n"].to_numpy(np.float64)


def _parts(known: tuple[np.ndarray, np.ndarray], buckets: np.ndarray, size: int) -> np.ndarray:
    """Into how many parts of ``size`` each bucket is cut; none if it is not known."""
    names, counts = known
    if not len(names):
        return np.zeros(buckets.shape, np.int64)
    place = np.minimum(np.searchsorted(names, buckets), len(names) - 1)
    return np.where(names[place] == buckets, np.ceil(counts[place] / size), 0).astype(np.int64)


def _spread(batches: Iterator[pa.RecordBatch], plan: dict) -> Iterator[pa.RecordBatch]:
    """Send vectors to their buckets and queries to those they visit.

    A large bucket is a grid: every part of its queries meets every part of its vectors in a task of its own.
    """
    for ids, vectors, marks in _matrices(batches):
        salt = ids & 0x7FFFFFFF
        kept = few_copies(ids, vectors, plan["copies"])
        asked = np.flatnonzero(marks)
        sides = [(kept, buckets_of(units(vectors[kept]), plan["tables"], plan["axes"]), True)]
        for first in range(0, len(asked), 256):
            some = asked[first : first + 256]
            sides.append((some, buckets_near(units(vectors[some]), plan["tables"], plan["axes"], plan["visits"]), False))
        for rows, buckets, is_vector in sides:
            row, bucket = np.repeat(rows, buckets.shape[1]), buckets.ravel()
            across, down = _parts(plan["vectors"], bucket, PART_VECTORS), _parts(plan["queries"], bucket, PART_QUERIES)
            copies = np.where(across > 0, down, 0) if is_vector else np.where(down > 0, across, 0)
            row, bucket, across, down = (np.repeat(x, copies) for x in (row, bucket, across, down))
            other = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
            part = other * across + salt[row] % np.maximum(across, 1) if is_vector else salt[row] % np.maximum(down, 1) * across + other
            width = vectors.dtype.itemsize * vectors.shape[1]
            for first in range(0, len(row), max(1, CHUNK_NUMBERS // vectors.shape[1])):
                own = slice(first, first + max(1, CHUNK_NUMBERS // vectors.shape[1]))
                n = len(row[own])
                offsets = pa.py_buffer((np.arange(n + 1) * width).astype(np.int32))
                content = pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(vectors[row[own]].tobytes())])
                columns = [pa.array(bucket[own]), pa.array(part[own]), pa.array(np.full(n, is_vector)), pa.array(ids[row[own]]),
                           pa.array(np.full(n, vectors.shape[1], np.int32)), content]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "part", "is_vector", "id", "dims", "vector"])


def _search(batches: Iterator[pa.RecordBatch], k: int, numbers: type) -> Iterator[pa.RecordBatch]:
    """Compare the queries of each part of a bucket, which come first, with its vectors as they stream by."""
    current, held, queries, best = None, [], None, None

    def result() -> pa.RecordBatch:
        query, found, scores = best if best else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        names = queries[0][query] if queries else np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    for batch in batches:
        place = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("bucket", "part", "is_vector")])
        limits = [0, *(np.flatnonzero(np.diff(place).any(0)) + 1).tolist(), batch.num_rows]
        for first, last in zip(limits[:-1], limits[1:]):
            if first == last:
                continue
            bucket, part, is_vector = place[:, first].tolist()
            dims = batch.column("dims")[first].as_py()
            content = b"".join(batch.column("vector").slice(first, last - first).to_pylist())
            ids, vectors = batch.column("id").to_numpy()[first:last], np.frombuffer(content, numbers).reshape(-1, dims)
            if (bucket, part) != current:
                if best:
                    yield result()
                current, held, queries, best = (bucket, part), [], None, None
            if not is_vector:
                held.append((ids, vectors))
                continue
            if queries is None and held:
                queries, floor = tuple(np.concatenate(x) for x in zip(*held)), np.full(sum(len(x[0]) for x in held), -2.0)
            if queries is None:
                continue
            step = max(1, CHUNK_NUMBERS // len(queries[0]))
            for start in range(0, len(ids), step):
                new = best_of(*queries, ids[start : start + step], vectors[start : start + step], k, floor)[:3]
                joined = [np.concatenate(x) for x in zip(best, new)] if best else new
                kept = first_k(*joined, k)
                best = [x[kept] for x in joined]
                full = np.bincount(best[0], minlength=len(floor)) == k
                lowest = np.full(len(floor), np.inf)
                np.minimum.at(lowest, best[0], best[2])
                floor = np.where(full, lowest, -2.0)
    if best:
        yield result()
