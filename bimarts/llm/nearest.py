"""Exact top-k search by inner product with vector-approximation files.

The approximation of a vector is one byte per component: the nearest of 256
steps between the smallest and largest value in its block.  It is stored beside
the exact vectors and is an eighth of their size.  A search scans the
approximations only; they bound every score from both sides.  The kth highest
lower bound over all blocks is a score that k vectors reach for certain, so
exact vectors are read for those alone whose upper bound reaches it, which are
few more than k for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bimarts.llm.text import stored

BLOCK_VECTORS = 8192
QUERY_VECTORS = 1024


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``vector`` holds whole numbers as doubles, so that every score is exact
    while it stays below 2^53.  Rows for which ``is_query`` holds are searched
    for among all rows.  Returns ``query_id``, ``rank`` (from 1), the found id
    as ``vec_id`` and ``score`` (long); equal scores rank by the smaller id.
    Vectors of different lengths are not compared.  A vector that is NULL or
    has a NULL or non-finite component takes no part, nor does a row without
    an id.  A query's own id is never found; other repeated vectors are.  Of
    several queries with one id, the one with the smallest vector is searched for.
    """
    usable = F.col(key).isNotNull() & F.expr(f"forall(`{vector}`, x -> x is not null and abs(x) < double('infinity'))")
    rows = vectors.filter(usable).select(
        F.monotonically_increasing_id().alias("place"),
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.size(vector).alias("dims"),
    )
    exact = stored(rows, "exact-vectors")
    cells = stored(exact.select("place", "id", "vector", "dims").mapInArrow(_packer(BLOCK_VECTORS, _cells(k)), _CELLS), "vector-cells")
    asked = stored(exact.filter("is_query").groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    packed = asked.select(F.col("id").alias("place"), "id", "vector", F.size("vector").alias("dims"))
    queries = packed.mapInArrow(_packer(QUERY_VECTORS, _queries), _QUERIES)

    # Each query block is sent to the approximations of every vector block of its dimension, by key.
    targets = cells.groupBy("dims").agg(F.collect_list("block").alias("blocks"))
    sent = queries.drop("block").join(targets, "dims").withColumn("block", F.explode("blocks")).drop("blocks")
    bounds = "query_id long, place long, least double, most double"
    scanned = stored(cells.join(sent, ["dims", "block"]).mapInArrow(_scanner(k), bounds), "score-bounds")

    highest = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("least")))
    certain = scanned.withColumn("n", highest).filter(F.col("n") <= k).groupBy("query_id").agg(F.max("n").alias("n"), F.min("least").alias("certain"))
    near = scanned.join(certain.filter(F.col("n") == k), "query_id", "left").filter("certain is null or most >= certain")
    score = F.expr("cast(aggregate(zip_with(vector, query, (x, y) -> x * y), 0D, (total, x) -> total + x) as long)")
    scored = (
        near.select("query_id", "place")
        .join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query")), "query_id")
        .join(exact.select("place", F.col("id").alias("vec_id"), "vector"), "place")
        .select("query_id", "vec_id", score.alias("score"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


_CELLS = "dims int, block long, ids binary, places binary, cells binary, low binary, step binary"
_QUERIES = "dims int, block long, query_ids binary, queries binary"


def _packer(size: int, encode):
    """Packs ``size`` vectors of one dimension into a row: ``dims``, ``block`` and what ``encode`` makes of them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held = TaskContext.get().partitionId(), 0, {}

        def block(dims: int) -> pa.RecordBatch:
            packed = encode(*(np.concatenate(x) for x in zip(*held.pop(dims))))
            columns = {"dims": pa.array([dims], pa.int32()), "block": pa.array([(task << 32) + number], pa.int64())}
            columns |= {name: pa.array([values.tobytes()], pa.binary()) for name, values in packed.items()}
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            ids, places, dims = (batch.column(c).to_numpy() for c in ("id", "place", "dims"))
            for d in np.unique(dims).tolist():
                own = np.flatnonzero(dims == d)
                vectors = batch.column("vector").take(pa.array(own)).flatten().to_numpy().reshape(len(own), d)
                for first in range(0, len(own), size):
                    part = slice(first, first + size)
                    held.setdefault(d, []).append((ids[own[part]], places[own[part]], vectors[part]))
                    if sum(len(x[0]) for x in held[d]) >= size:
                        yield block(d)
                        number += 1
        for d in list(held):
            yield block(d)
            number += 1

    return pack


def _queries(ids: np.ndarray, places: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    return {"query_ids": ids, "queries": vectors}


def _cells(k: int):
    def encode(ids: np.ndarray, places: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
        kept = reachable(ids, vectors, k)
        low, step, cells = approximate(vectors[kept])
        return {"ids": ids[kept], "places": places[kept], "cells": cells, "low": low, "step": step}

    return encode


def reachable(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Which vectors of a block can be among the best ``k`` of any query.

    Equal vectors have equal scores, and the smaller ids win.  At most ``k`` rows
    of one id count, and one id may be the query's own, so the first ``2 * k`` of equal vectors are enough.
    """
    if not vectors.shape[1]:
        same = np.zeros(len(ids), np.int64)
    else:
        whole = np.ascontiguousarray(vectors + 0.0).view(f"V{8 * vectors.shape[1]}").ravel()
        same = np.unique(whole, return_inverse=True)[1]
    order = np.lexsort([ids, same])
    order = order[_rank(same[order], ids[order]) < k]
    return np.sort(order[_rank(same[order]) < 2 * k])


def _rank(*groups: np.ndarray) -> np.ndarray:
    """The place of every row within its run of equal ``groups``, from 0."""
    at = np.arange(len(groups[0]))
    begins = np.any([np.diff(g, prepend=g[:1] - 1) != 0 for g in groups], axis=0)
    return at - np.maximum.accumulate(np.where(begins, at, 0))


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest value and the step of each component, and the nearest step of every value."""
    low = vectors.min(0)
    step = (vectors.max(0) - low) / 255
    return low, step, np.rint((vectors - low) / np.where(step > 0, step, 1)).astype(np.uint8)


def _scanner(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, places, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "places", "query_ids"))
                low, step = np.frombuffer(row["low"]), np.frombuffer(row["step"])
                cells = np.frombuffer(row["cells"], np.uint8).reshape(len(ids), row["dims"])
                queries = np.frombuffer(row["queries"]).reshape(len(query_ids), row["dims"])
                q, v, least, most = scan(ids, (low, step, cells), query_ids, queries, k)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[q], "place": places[v], "least": least, "most": most})

    return run


def scan(ids, approximation, query_ids, queries, k) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a query and a vector that can be among the query's best ``k`` of this block, with bounds of their scores."""
    low, step, cells = approximation
    middle = (queries * step) @ cells.T.astype(float) + (queries @ low)[:, None]
    # A value is half a step from its cell at most; the rest covers the rounding of this computation.
    largest = np.abs(low) + 256 * step
    reach = np.abs(queries) @ (step / 2 + 1e-12 * largest) + 1e-6
    middle[query_ids[:, None] == ids[None, :]] = -np.inf
    kth = np.partition(middle, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(query_ids), -np.inf)
    q, v = np.nonzero((middle >= (kth - 2 * reach)[:, None]) & (middle > -np.inf))
    return q, v, middle[q, v] - reach[q], middle[q, v] + reach[q]
