"""Removing passages that occur more than once anywhere in a corpus.

A word is removed if a window of ``window`` consecutive words that covers it
also starts somewhere else, in the same document or another one.  Windows are
found level by level: short windows are counted first, and only those that are
repeated are extended to twice their length, until the full length is reached
or no candidate is left.

Counting is done by value, not by row.  Documents are packed into blocks of
some megabytes.  Each block sends its distinct hashes once, split by range, to
the task that owns that range; the task answers with one flag per hash: does
another block have it as well?  A passage that a third of all documents share
therefore reaches its task once per block, and no task ever holds the places
where a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bimarts.llm.text import NOT_SPACE, find_words, hash_windows, hash_words, mix, slide, stored, text_chunks, within

BLOCK_BYTES = 8 << 20
# Hashes that one counting task holds at once: 2^21 take 16 MB.
RANGE_HASHES = 1 << 21


def drop_repeats(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``, and ``n_words`` and ``n_removed``.

    Words are runs of characters other than ASCII white space, compared
    exactly as they are; ``n_words`` counts them before the removal.  What
    stays keeps its white space.  A NULL text stays NULL and has no words; a
    text of fewer than ``window`` words stays whole.  Repeated rows count as
    separate documents, so each copy loses every window.  All other columns
    are returned as they are, except for columns already named ``n_words`` or
    ``n_removed``, which are replaced.

    Windows are compared by 64-bit hashes: two different windows among N are
    taken for equal with a chance of about N^2 / 2^65.
    """
    docs = docs.drop("n_words", "n_removed")
    blocks = stored(docs.mapInArrow(_packer(text), "block long, n_words long, rows binary"), "text-blocks")
    words = blocks.agg(F.sum("n_words")).first()[0] or 0
    half = -(-window // 2)

    # Every window holds one smallest hash among its half-length windows.  Copies of the window share it,
    # so counting those smallest hashes, a tenth of all, finds every candidate.
    known = _in_other_blocks(blocks, _sampler(text, half, window), words * 2 // (window - half + 2))
    halves = _with_answers(blocks, known, "halves")
    known = _in_other_blocks(halves, _extender(text, half, window), words // 4)
    wholes = _with_answers(halves, known, "wholes")

    schema = T.StructType(docs.schema.fields + [T.StructField(c, T.LongType()) for c in ("n_words", "n_removed")])
    return wholes.mapInArrow(_cutter(text, half, window), schema)


def _with_answers(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """Blocks with the answers of all hash ranges, in range order."""
    own = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "found"))).alias("_found"))
    own = own.select("block", F.col("_found.found").alias(name))
    return blocks.join(own, "block", "left")


def _in_other_blocks(blocks: DataFrame, hashes_of, expected: int) -> DataFrame:
    """Per block and hash range, one flag for each distinct hash of the block: does another block have it?"""
    bits = max(4, min(40, int(np.ceil(np.log2(max(1, expected) / RANGE_HASHES)))))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, own in hashes_of(batches):
            own = np.unique(own)
            part = own >> np.uint64(64 - bits)
            cuts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
            pieces = [own[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(own)])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cuts].astype(np.int64)), pa.array([block] * len(cuts), pa.int64()), pa.array(pieces, pa.binary())],
                ["part", "block", "hashes"],
            )

    def answer(group: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint64) for x in group.column("hashes").to_pylist()]
        values, place, times = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        found = np.split(times[place] > 1, np.cumsum([len(x) for x in own])[:-1])
        packed = pa.array([x.tobytes() for x in found], pa.binary())
        return pa.table({"part": group.column("part"), "block": group.column("block"), "found": packed})

    return (
        blocks.mapInArrow(split, "part long, block long, hashes binary")
        .groupBy("part")
        .applyInArrow(answer, "part long, block long, found binary")
    )


def _packer(text: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        options = pa.ipc.IpcWriteOptions(compression="zstd")

        def block(held: list[pa.RecordBatch], words: int) -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=options) as out:
                for x in held:
                    out.write_batch(x)
            values = [(task << 32) + number], [words], [sink.getvalue().to_pybytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, (pa.int64(), pa.int64(), pa.binary()))], ["block", "n_words", "rows"]
            )

        held, size, words = [], 0, 0
        for chunk, texts in text_chunks(batches, text):
            if held and size + sum(map(len, texts)) > BLOCK_BYTES:
                yield block(held, words)
                held, size, words, number = [], 0, 0, number + 1
            held.append(chunk)
            size += sum(map(len, texts))
            words += sum(x.count(b" ") + 1 for x in texts)
        if held:
            yield block(held, words)

    return pack


def _unpack(rows: bytes) -> list[pa.RecordBatch]:
    return list(pa.ipc.open_stream(rows))


def _block_words(rows: bytes, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the number of words of each of its texts."""
    hashes, counts = [], []
    for _, texts in text_chunks(_unpack(rows), text):
        data, starts, ends, own = find_words(texts, NOT_SPACE)
        hashes.append(hash_words(data, starts, ends))
        counts.append(own)
    return np.concatenate(hashes), np.concatenate(counts)


def _samples(words: np.ndarray, counts: np.ndarray, half: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest half-length hash in each full window (0 where none starts), and all hashes so chosen."""
    short = hash_windows(words, half)
    least = slide(np.minimum, short, window - half + 1)
    least = np.where(within(counts, window)[: len(least)], least, 0)
    pad = np.zeros(window - half, np.uint64)
    chosen = short[slide(np.maximum, np.concatenate([pad, least, pad]), window - half + 1) == short] if len(least) else least
    # Smallest hashes lie close together; mixed, they spread evenly over the ranges that count them.
    return mix(least), mix(chosen)


def _repeated(own: np.ndarray, answers: list[bytes] | None, wanted: np.ndarray) -> np.ndarray:
    """Which of ``wanted`` occur more than once, given all hashes of the block and the answers for the distinct ones."""
    values, times = np.unique(own, return_counts=True)
    elsewhere = np.frombuffer(b"".join(answers or []), bool)
    return np.isin(wanted, values[(times > 1) | elsewhere])


def _candidates(rows: bytes, text: str, half: int, window: int, halves: list[bytes] | None):
    """Hashes of all windows of a block, and whether the half-length level leaves each as a candidate."""
    words, counts = _block_words(rows, text)
    least, chosen = _samples(words, counts, half, window)
    return hash_windows(words, window), _repeated(chosen, halves, least) & (least > 0), counts


def _sampler(text: str, half: int, window: int):
    def hashes(batches: Iterator[pa.RecordBatch]):
        for block, rows in _rows(batches, "block", "rows"):
            yield block, _samples(*_block_words(rows, text), half, window)[1]

    return hashes


def _extender(text: str, half: int, window: int):
    def hashes(batches: Iterator[pa.RecordBatch]):
        for block, rows, halves in _rows(batches, "block", "rows", "halves"):
            whole, candidate, _ = _candidates(rows, text, half, window, halves)
            yield block, whole[candidate]

    return hashes


def _cutter(text: str, half: int, window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, halves, wholes in _rows(batches, "rows", "halves", "wholes"):
            whole, candidate, counts = _candidates(rows, text, half, window, halves)
            begins = np.flatnonzero(candidate)
            begins = begins[_repeated(whole[begins], wholes, whole[begins])]
            # +1 where a repeated window begins, -1 behind it: positive sums are covered words.
            change = np.zeros(counts.sum() + window + 1, np.int32)
            change[begins] += 1
            change[begins + window] -= 1
            removed = np.cumsum(change)[: counts.sum()] > 0
            for chunk, texts in text_chunks(_unpack(rows), text):
                n = counts[: len(texts)]
                yield _shorter(chunk, texts, text, n, removed[: n.sum()])
                counts, removed = counts[len(texts) :], removed[n.sum() :]

    return cut


def _shorter(chunk: pa.RecordBatch, texts: list[bytes], text: str, counts: np.ndarray, removed: np.ndarray) -> pa.RecordBatch:
    """The rows with their removed words cut out, each with the white space that follows it."""
    column = chunk.schema.get_field_index(text)
    lost = np.diff(np.concatenate([[0], np.cumsum(removed)])[np.concatenate([[0], np.cumsum(counts)])])
    if lost.any():
        kept = chunk.column(column).to_pylist()
        last = np.cumsum(counts)
        for i in np.flatnonzero(lost):
            data, starts, _, _ = find_words([texts[i]], NOT_SPACE)
            stays = np.repeat(~removed[last[i] - counts[i] : last[i]], np.diff(np.append(starts, len(data) - 1)))
            kept[i] = texts[i][: starts[0]].decode() + data[starts[0] : -1][stays].tobytes().decode()
        chunk = chunk.set_column(column, chunk.schema.field(column), pa.array(kept, chunk.schema.field(column).type))
    arrays = [*chunk.columns, pa.array(counts, pa.int64()), pa.array(lost, pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, [*chunk.schema.names, "n_words", "n_removed"])


def _rows(batches: Iterator[pa.RecordBatch], *columns: str):
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(batch.column(c)[i].as_py() for c in columns)
