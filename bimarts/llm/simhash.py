"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Every document gets a 64-bit fingerprint of its word shingles.  Documents with
the same fingerprint are one node.  Two different fingerprints within the
allowed distance agree in all but ``distance`` of the pieces that 64 bits are
cut into, so each fingerprint joins one shard for every way of leaving out
that many pieces.  A shard is a BK-tree: a child hangs below its parent under
their integer Hamming distance, and a search follows only those edges that can
still lead into the radius.

A shard's fingerprints agree in all bits but those of the pieces left out.
With a distance of 2 these are 22 bits at most, so a shard is never larger
than 2^22 fingerprints (32 MB), however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts.llm.text import stored

QUERIES_AT_ONCE = 1 << 15


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id reachable.

    Fingerprints are linked if at most ``distance`` bits differ, and
    ``component_id`` is the smallest ``doc_id`` that links lead to, the own
    one included.  Letters A-Z count as lower case; words are runs of
    characters other than ASCII white space.  A text of fewer words than
    ``shingle`` is one shingle; a text without words, or NULL, has the
    fingerprint 0 and is linked like any other.  Repeated rows give repeated
    results.  Rows without an id get the smallest id among their links, NULL
    if there is none.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    prints = stored(rows.mapInArrow(_fingerprinter(shingle), "doc_id long, fingerprint long"), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(_links(nodes, distance))
    rooted = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _fingerprinter(shingle: int):
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    lanes = np.arange(8) * 256

    def fingerprint(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate([[0], ends[:-1]])
        width = min(shingle, len(words))
        spans = zip(starts[: len(words) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist())
        digest = xxhash.xxh64_intdigest
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        # Count each byte value in each of the eight byte places, then the bits of those values.
        seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + lanes).ravel(), minlength=2048).reshape(8, 256)
        return int(np.packbits((seen @ bits).ravel() * 2 > len(hashes), bitorder="little").view(np.int64)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return run


def _links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``distance``; in each shard one per fingerprint at most."""
    pieces = distance + 4
    edges = np.linspace(0, 64, pieces + 1).astype(int)
    masks = []
    for left_out in combinations(range(pieces), distance):
        mask = (1 << 64) - 1
        for p in left_out:
            mask &= ~(((1 << int(edges[p + 1] - edges[p])) - 1) << int(edges[p]))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards = F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("way", "mask")
    return (
        nodes.select("fingerprint", shards)
        .groupBy("way", F.expr("fingerprint & mask").alias("shared"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(_tree_searcher(distance), "src long, dst long")
        .distinct()
    )


def _tree_searcher(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = np.diff(members.offsets.to_numpy())
            prints = members.flatten().to_numpy().astype(np.int64).view(np.uint64)
            labels = forest_components(prints, np.repeat(np.cumsum(sizes) - sizes, sizes), distance)
            linked = labels != np.arange(len(labels))
            pairs = prints.view(np.int64)[linked], prints.view(np.int64)[labels[linked]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in pairs], ["src", "dst"])

    return run


def forest_components(prints: np.ndarray, roots: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first one it is linked to, directly or not, within its own tree.

    ``roots`` names, for each fingerprint, the first one of its shard, which
    becomes the root of the shard's BK-tree.  All trees are built and searched
    together, one level at a time.
    """
    n = len(prints)
    parent, edge = np.full(n, -1), np.zeros(n, np.int64)
    moving, at = np.flatnonzero(roots != np.arange(n)), roots[roots != np.arange(n)]
    while len(moving):
        away = np.bitwise_count(prints[moving] ^ prints[at]).astype(np.int64)
        _, first, slot = np.unique(at * 65 + away, return_index=True, return_inverse=True)
        parent[moving[first]], edge[moving[first]] = at[first], away[first]
        at = moving[first][slot]
        stays = at != moving
        moving, at = moving[stays], at[stays]
    children = np.flatnonzero(parent >= 0)
    keys = parent[children] * 65 + edge[children]
    order = np.argsort(keys, kind="stable")
    children, keys = children[order], keys[order]

    labels = np.arange(n)
    for begin in range(0, n, QUERIES_AT_ONCE):
        query = np.arange(begin, min(n, begin + QUERIES_AT_ONCE))
        node = roots[query]
        near = []
        while len(query):
            away = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near.append(np.stack([query, node])[:, (away <= distance) & (query > node)])
            low = np.searchsorted(keys, node * 65 + np.maximum(away - distance, 0))
            high = np.searchsorted(keys, node * 65 + np.minimum(away + distance, 64), "right")
            width = high - low
            step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            query, node = np.repeat(query, width), children[np.repeat(low, width) + step]
        labels = _merge(labels, *np.concatenate(near, axis=1))
    return labels


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking each ``a`` with its ``b``; a component is named by its smallest member."""
    while True:
        x, y = labels[a], labels[b]
        low, high = np.minimum(x, y), np.maximum(x, y)
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with a link.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Each round
    is written down, so a lost executor repeats one round at most.
    """
    links = stored(links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")), "links")
    before = None
    while True:
        both = links.union(links.select("dst", "src"))
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        outer = both.join(least, "src").filter("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        outer = outer.distinct()
        least = outer.groupBy("src").agg(F.min("dst").alias("least"))
        inner = outer.join(least, "src").select(
            F.when(F.col("dst") == F.col("least"), F.col("src")).otherwise(F.col("dst")).alias("src"), F.col("least").alias("dst")
        )
        links = stored(inner.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
        before = now
