"""Finding benchmark items in a corpus by spaced seeds.

A seed is a hash of five tokens of a text at fixed distances; the tokens that
its mask leaves out do not count.  The masks are chosen so that every item of
eight tokens or more keeps at least one seed when a fifth of its tokens are
substituted, wherever these are.  The seeds of documents are joined with those
of the benchmark; around each shared seed the item is laid over the document
and the tokens that agree are counted.  Where words were added or left out, the
two are aligned with gaps.

The join happens where the documents are: every task gets the sorted seeds of
the benchmark, in parts of a fixed size with one pass over the documents each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bimarts.llm.text import WORD_BYTES, find_words, hash_words, mix, text_chunks

# Tokens marked # belong to a seed, those marked - may differ.
MASKS = ("#####", "##-###", "##--#-##")
# Scripts written without spaces, in which every character is a token: Thai to Tibetan, Burmese, Khmer, Kana and Han.
_ALONE = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
# Punctuation and symbols beyond ASCII.
_MARKS = re.compile("[\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u303f\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
# Benchmark tokens sent to the tasks at once; each takes about 40 bytes with its seeds.
PART_TOKENS = 1_000_000
# A document that quotes a part of an item leaks it from this many tokens on, of which the wanted share agrees.
# With four fifths that is any 13 tokens in a row.
PART = 16
# Tokens or seeds compared at once; wording that many items share makes many alignments.
COMPARED_TOKENS = 1 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, agree: float = 0.8, least: int = 8, text: str = "text"
) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with the number of agreeing tokens and their ``share`` of the item.

    Tokens are runs of letters and digits, compared without regard to case; in
    scripts without spaces each character is one.  An item leaks
    into a document that holds all of it, with at most the share 1 - ``agree``
    of its tokens substituted, added or left out, or that quotes a part: PART
    tokens of which the share ``agree`` stand in place.  Items of fewer than
    ``least`` tokens (8 or more) prove nothing and are not looked for.  NULL and empty texts hold no
    leak, and a repeated document or item id is reported once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    found = None
    for part in _parts(items, least, agree):
        shared = docs.sparkSession.sparkContext.broadcast(part)
        own = rows.mapInArrow(_finder(shared, agree), "doc_id long, item_id long, n_agree long, share double")
        found = own if found is None else found.union(own)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, n_agree long, share double")
    return found.groupBy("doc_id", "item_id").agg(F.max("n_agree").alias("n_agree"), F.max("share").alias("share"))


def _parts(items: DataFrame, least: int, agree: float) -> Iterator[dict]:
    """Benchmark items, hashed by Spark's tasks, in parts of about PART_TOKENS tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in text_chunks(batches):
            data, starts, ends, counts = find_words([fold(t) for t in texts], WORD_BYTES)
            tokens = np.split(hash_words(data, starts, ends), np.cumsum(counts)[:-1])
            kept = np.flatnonzero(counts >= max(least, 8))
            columns = [chunk.column("item_id").take(pa.array(kept)), pa.array([tokens[i].tobytes() for i in kept], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "tokens"])

    held, size = [], 0
    for row in items.mapInArrow(run, "item_id long, tokens binary").toLocalIterator():
        held.append((row.item_id, np.frombuffer(row.tokens, np.uint64)))
        size += len(held[-1][1])
        if size >= PART_TOKENS:
            yield seed_index(held)
            held, size = [], 0
    if held:
        yield seed_index(held)


def fold(text: bytes) -> bytes:
    """A UTF-8 text whose tokens stand apart and do not differ in case, accented letters included."""
    if text.isascii():
        return text.lower()
    return _ALONE.sub(r" \g<0> ", _MARKS.sub(" ", text.decode(errors="replace").casefold())).encode()


def needed(counts: np.ndarray, agree: float) -> np.ndarray:
    """The fewest tokens that are the share ``agree`` of ``counts``."""
    return np.ceil(agree * np.asarray(counts) - 1e-9).astype(np.int64)


def masked(tokens: np.ndarray, mask: str) -> np.ndarray:
    """A hash of the tokens that ``mask`` marks, from every place where it fits."""
    places = len(tokens) - len(mask) + 1
    seeds = np.zeros(max(0, places), np.uint64)
    for offset in [i for i, mark in enumerate(mask) if mark == "#"] if places > 0 else []:
        seeds = mix(seeds * np.uint64(0x9E3779B97F4A7C15) + tokens[offset : offset + places])
    return seeds


def seed_index(items: list[tuple[int, np.ndarray]]) -> dict:
    """For every mask, the sorted seeds of the items and the tokens where they start."""
    ids = np.array([i if i is not None else -1 for i, _ in items], np.int64)
    tokens, counts = np.concatenate([t for _, t in items]), np.array([len(t) for _, t in items])
    first = np.cumsum(counts) - counts
    item = np.repeat(np.arange(len(items)), counts)
    seeds, offsets, places = {}, {}, [np.zeros(0, np.int64)]
    for mask in MASKS:
        starts = np.flatnonzero(np.arange(len(tokens)) + len(mask) <= (first + counts)[item])
        values = masked(tokens, mask)[starts]
        order = np.argsort(values, kind="stable")
        # One bit per leading 20 bits rules out nearly all seeds of a document without a search.
        near = np.zeros(1 << 20, bool)
        near[values >> np.uint64(44)] = True
        seeds[mask] = values[order], near
        offsets[mask] = sum(len(p) for p in places)
        places.append(starts[order])
    return {
        "ids": ids, "tokens": tokens, "first": first, "counts": counts, "item": item,
        "seeds": seeds, "offsets": offsets, "starts": np.concatenate(places),
    }


def _finder(shared, agree: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for chunk, texts in text_chunks(batches):
            doc, item, matches = overlaps(index, [fold(t) for t in texts], agree)
            ids = chunk.column("doc_id").take(pa.array(doc))
            items = pa.array(index["ids"][item], pa.int64())
            share = pa.array(matches / index["counts"][item], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [ids, items, pa.array(matches, pa.int64()), share], ["doc_id", "item_id", "n_agree", "share"]
            )

    return run


def overlaps(index: dict, texts: list[bytes], agree: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in the list of texts, items, and agreeing tokens, of all alignments that reach ``agree``."""
    data, starts, ends, counts = find_words(texts, WORD_BYTES)
    tokens = hash_words(data, starts, ends)
    doc = np.repeat(np.arange(len(texts)), counts)
    item, own, begin, times = _alignments(index, tokens, doc, np.cumsum(counts) - counts, int(counts.max(initial=0)))
    parts = _split(index["counts"][item], item, own, begin)
    matches, quoted = (np.concatenate(x) for x in zip(*(_agreeing(index, tokens, doc, *part, agree) for part in parts)))
    whole = matches >= needed(index["counts"][item], agree)

    # Documents without the whole item at one alignment may hold it with words added or left out.
    pair = np.cumsum(np.append(0, (np.diff(item) != 0) | (np.diff(own) != 0)))[: len(item)]
    left = np.flatnonzero(_enough_seeds(index, pair, item, begin, times, agree) & ~np.isin(pair, pair[whole]))
    for n in np.unique(index["counts"][item[left]]).tolist():
        same = left[index["counts"][item[left]] == n]
        shift = n - int(needed(n, agree))
        for rows in _split(np.full(len(same), 2 * shift + 1), same):
            found = _with_gaps(index, tokens, doc, item[rows[0]], own[rows[0]], begin[rows[0]], n, shift)
            whole[rows[0]] = found > 0
            matches[rows[0]] = np.maximum(matches[rows[0]], found)

    # The best alignment stands for its document and item.
    found = np.flatnonzero(whole | quoted)
    found = found[np.lexsort([-matches[found], pair[found]])]
    found = found[np.diff(pair[found], prepend=-1) != 0]
    return own[found], item[found], matches[found]


def _alignments(index, tokens, doc, first, longest: int) -> tuple[np.ndarray, ...]:
    """Items, documents, the tokens where the items would begin, and how many seeds agree with that.

    Each alignment comes once, in order.  It may begin before its document does.
    """
    reach = int(index["counts"].max())
    width = longest + 2 * reach
    hits = []
    for mask, (values, near) in index["seeds"].items():
        seeds = masked(tokens, mask)
        at = np.flatnonzero(near[seeds >> np.uint64(44)] & (doc[: len(seeds)] == doc[len(mask) - 1 :][: len(seeds)]))
        low, high = np.searchsorted(values, seeds[at]), np.searchsorted(values, seeds[at], "right")
        hits.append(np.stack([at, low + index["offsets"][mask], high - low])[:, high > low])
    hits = np.concatenate(hits, axis=1)
    keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # In the order of the document, most seeds of an alignment fall into one part and become one key there.
    for at, low, n in _split(*(hits[i, np.argsort(hits[0], kind="stable")] for i in (2, 0, 1, 2))):
        place = index["starts"][np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
        item, at = index["item"][place], np.repeat(at, n)
        begin = at - (place - index["first"][item]) - first[doc[at]] + reach
        found, n = np.unique((item * len(first) + doc[at]) * width + begin, return_counts=True)
        keys.append(found)
        times.append(n)
    keys, place = np.unique(np.concatenate(keys), return_inverse=True)
    times = np.bincount(place, np.concatenate(times), len(keys)).astype(np.int64)
    pair, begin = np.divmod(keys, width)
    item, own = np.divmod(pair, len(first))
    return item, own, begin - reach + first[own], times


def _split(sizes: np.ndarray, *columns: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The columns in parts whose rows have about COMPARED_TOKENS as their summed ``sizes``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // COMPARED_TOKENS)) + 1
    return list(zip(*(np.split(x, cuts) for x in columns)))


def _agreeing(index, tokens, doc, item, own, begin, agree) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each item agree with its document from ``begin`` on, and whether a part of it is quoted there."""
    width = index["counts"][item]
    first = np.cumsum(width) - width
    step = np.arange(width.sum()) - np.repeat(first, width)
    there = np.repeat(begin, width) + step
    place = np.clip(there, 0, len(tokens) - 1)
    same = (there == place) & (doc[place] == np.repeat(own, width))
    same &= tokens[place] == index["tokens"][np.repeat(index["first"][item], width) + step]
    total = np.append(0, np.cumsum(same))
    starts = np.flatnonzero(step + PART <= np.repeat(width, width))
    dense = starts[total[starts + PART] - total[starts] >= needed(PART, agree)]
    quoted = np.bincount(np.repeat(np.arange(len(item)), width)[dense], minlength=len(item)) > 0
    return total[first + width] - total[first], quoted


def _enough_seeds(index, pair, item, begin, times, agree) -> np.ndarray:
    """Whether so many seeds lie around an alignment as the whole item leaves there, however its changes fall."""
    counts = index["counts"][item]
    shift = counts - needed(counts, agree)
    # Pairs lie so far apart that no alignment of another pair is within reach.
    key = pair * (4 * int(counts.max(initial=0)) + int(np.ptp(begin) if len(begin) else 0) + 1) + begin
    total = np.append(0, np.cumsum(times))
    around = total[np.searchsorted(key, key + shift, "right")] - total[np.searchsorted(key, key - shift)]
    # A change spoils the seeds of a mask that lie over it, at most as many as the mask is long.
    return around >= sum(np.maximum(0, counts + 1 - len(mask) * (1 + shift)) for mask in MASKS)


def _with_gaps(index, tokens, doc, item, own, begin, n: int, shift: int) -> np.ndarray:
    """Agreeing tokens of items of ``n`` tokens that need at most ``shift`` changes near ``begin``, or 0.

    Column c of the table is the alignment that begins c - ``shift`` tokens
    after ``begin``.  A value is ``change`` for every change minus the agreeing tokens.
    """
    change = n + 1
    across = np.arange(2 * shift + 1)
    cost = np.zeros((len(item), len(across)), np.int64)
    for i in range(n):
        there = begin[:, None] - shift + i + across
        place = np.clip(there, 0, len(tokens) - 1)
        same = (there == place) & (doc[place] == own[:, None]) & (tokens[place] == index["tokens"][index["first"][item] + i][:, None])
        left_out = np.pad(cost[:, 1:], ((0, 0), (0, 1)), constant_values=change * change) + change
        cost = np.minimum(cost + np.where(same, -1, change), left_out)
        # Words added to the document lead from one alignment to the next.
        cost = np.minimum.accumulate(cost - change * across, axis=1) + change * across
    best = cost.min(axis=1)
    changes = -(-best // change)
    return np.where(changes <= shift, changes * change - best, 0)
