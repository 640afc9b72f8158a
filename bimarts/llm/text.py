"""Whole texts as flat numpy arrays: chunks of rows, word boundaries, hashes of words and of word windows.

Everything here works on UTF-8 bytes, many documents at a time, so that tasks
spend their time in numpy and hold only one chunk of text in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bimarts.sources.store import new_run_dir

CHUNK_BYTES = 2 << 20

_BYTES = np.arange(256)
# Words are runs of bytes outside ASCII white space.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
# Words are runs of lower-case letters, digits and everything beyond ASCII.
WORD_BYTES = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, and values that
    must not change on a retry stay as they were written.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_chunks(
    batches: Iterable[pa.RecordBatch], text: str = "text", size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches into slices of about ``size`` bytes of text; a longer text gets a slice of its own."""
    for batch in batches:
        column = batch.column(text).cast(pa.binary())
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy() + 1)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first), [t or b"" for t in column[first:last].to_pylist()]
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(texts: list[bytes], inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts laid end to end, where each word starts and ends in them, and the words of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(inside[data].view(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([len(t) + 1 for t in texts])
    return data, starts, ends, np.diff(np.searchsorted(starts, limits), prepend=0)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(offsets[-1] + lengths[-1]) - np.repeat(offsets, lengths)
    letters = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    powers = np.cumprod(np.full(lengths.max(), 0xD6E8FEB86659FD93, np.uint64))
    values = letters[data[np.repeat(starts - offsets, lengths) + np.arange(len(place))]] * powers[place]
    return mix(np.add.reduceat(values, offsets) + lengths.astype(np.uint64))


def slide(combine, values: np.ndarray, width: int) -> np.ndarray:
    """``combine`` over every run of ``width`` neighbours, in log2(width) steps; for minimum and maximum."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[: max(0, len(values) - step)], values[step:])
        span += step
    return values


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` word hashes."""
    return slide(lambda a, b: mix(a * np.uint64(0x9E3779B97F4A7C15) + b), words, width)


def within(counts: np.ndarray, width: int) -> np.ndarray:
    """For every word, whether a window of ``width`` words that starts there ends in the same text."""
    ends = np.repeat(np.cumsum(counts), counts)
    return np.arange(len(ends)) + width <= ends
