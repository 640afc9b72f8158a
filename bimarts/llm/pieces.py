"""SentencePiece BPE encoding and decoding of whole texts in vectorised merge rounds.

A chunk of texts is cut into words at the places that no piece of the model
spans.  Each distinct word is encoded once.  Words are cut further between any
two characters that stand side by side in no piece: no merge can cross such a
place, so that long runs without a blank fall into short parts.  All parts lie
end to end in flat arrays of symbols; every round finds the best pair of each part, merges it, and
drops the parts in which no pair is left.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from bimarts.llm.text import text_chunks

SPACE = "▁"
NO_PAIR = np.int64(1 << 40)
_SLOTS = 18
# Larger chunks repeat more words, which are then encoded once.
ENCODED_BYTES = 6 << 20
# Words are merged so many characters at a time: a round holds a dozen arrays over all of them.
MERGED_CHARS = 1 << 18
# Blanks that may part words; a model whose pieces contain them keeps them inside.
_BREAKS = "\n\t\r"


@dataclass
class PieceModel:
    """What encoding needs from a BPE model with byte fallback, as plain arrays."""

    char_ids: np.ndarray  # code point -> symbol, or -1
    keys: np.ndarray  # hash table of symbol pairs
    merged: np.ndarray  # the symbol that a pair becomes
    ranks: np.ndarray  # its rank; the smallest merges first
    hasty: np.ndarray  # symbol -> whether it can merge on before another pair of its own rank
    neighbours: np.ndarray  # sorted pairs of characters that stand side by side in some piece
    byte_ids: np.ndarray
    known: int  # symbols from here on are characters without a piece of their own
    end: int
    texts: list[bytes]  # id -> what it decodes to
    breaks: str


def load_model(path: str) -> PieceModel:
    """Read a BPE model that neither rewrites characters nor trims blanks."""
    with open(path, "rb") as f:
        source = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    n = source.get_piece_size()
    special = [source.is_control(i) or source.is_byte(i) or source.is_unknown(i) for i in range(n)]
    pieces = {source.id_to_piece(i): i for i in range(n) if not special[i]}
    symbols = dict(pieces)
    for c in sorted({c for p in pieces for c in p} - set(pieces)):
        symbols[c] = len(symbols) + n
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("pieces that span two words are not supported")

    char_ids = np.full(0x110000, -1, np.int64)
    for p, i in symbols.items():
        if len(p) == 1:
            char_ids[ord(p)] = i
    char_ids[0x20] = char_ids[ord(SPACE)]

    scores = np.array([-source.get_score(i) for i in range(n)])
    rank = np.unique(scores, return_inverse=True)[1]
    width = max(symbols.values()) + 1
    hasty = np.zeros(width, bool)
    keys, merged, ranks = np.full(1 << _SLOTS, -1), np.zeros(1 << _SLOTS, np.int64), np.full(1 << _SLOTS, NO_PAIR)
    for p, i in pieces.items():
        for cut in range(1, len(p)):
            pair = symbols.get(p[:cut]), symbols.get(p[cut:])
            if None in pair:
                continue
            for half in pair:
                if half < n and rank[half] >= rank[i]:
                    hasty[half] = True
            key = (pair[0] << 20) + pair[1]
            slot = int(_slot(np.array([key]))[0])
            while keys[slot] >= 0:
                slot = (slot + 1) % len(keys)
            keys[slot], merged[slot], ranks[slot] = key, i, rank[i]

    beside = sorted({(symbols[a] << 20) + symbols[b] for p in pieces for a, b in zip(p, p[1:])})
    byte_ids = np.zeros(256, np.int64)
    texts = [b""] * n
    for i in range(n):
        if source.is_byte(i):
            value = int(source.id_to_piece(i)[3:5], 16)
            byte_ids[value], texts[i] = i, bytes([value])
        elif source.is_unknown(i):
            texts[i] = " ⁇ ".encode()
        elif not source.is_control(i):
            texts[i] = source.id_to_piece(i).replace(SPACE, " ").encode()
    breaks = "".join(c for c in _BREAKS if not any(c in p for p in pieces))
    return PieceModel(char_ids, keys, merged, ranks, hasty, np.array(beside), byte_ids, n, source.eos_id(), texts, breaks)


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)


def _pairs(model: PieceModel, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The table slot of each pair; a slot of rank NO_PAIR if it does not merge."""
    keys = np.where((left < 0) | (right < 0), -2, (left << 20) + right)
    slots = _slot(keys)
    open_ = np.flatnonzero((model.keys[slots] != keys) & (model.keys[slots] >= 0))
    while len(open_):
        slots[open_] = (slots[open_] + 1) % len(model.keys)
        found = model.keys[slots[open_]]
        open_ = open_[(found != keys[open_]) & (found >= 0)]
    return slots


def encode_words(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words end to end, and how many each word has."""
    lengths = np.array([len(w) for w in words], np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    symbols = model.char_ids[codes]
    # Characters that no piece holds are carried as negative code points.
    symbols = np.where(symbols < 0, -codes - 1, symbols)
    owner = np.repeat(np.arange(len(words)), lengths)
    apart = np.ones(len(symbols), bool)
    both = (symbols[:-1] << 20) + symbols[1:]
    place = np.minimum(np.searchsorted(model.neighbours, both), len(model.neighbours) - 1)
    apart[1:] = (owner[1:] != owner[:-1]) | (symbols[:-1] < 0) | (symbols[1:] < 0) | (model.neighbours[place] != both)
    word, owner = np.cumsum(apart) - 1, owner[apart]
    same = np.append(word[1:] == word[:-1], False) if len(word) else np.zeros(0, bool)
    slots = np.where(same, _pairs(model, symbols, np.roll(symbols, -1)), -1) if len(word) else symbols
    ranks = np.where(same, model.ranks[slots], NO_PAIR)

    done_symbols, done_words = [], []
    while len(symbols):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(ranks, starts)
        active = np.repeat(best < NO_PAIR, sizes)
        if not active.all():
            done_symbols.append(symbols[~active])
            done_words.append(word[~active])
            symbols, word, slots, ranks = symbols[active], word[active], slots[active], ranks[active]
            sizes, best = sizes[best < NO_PAIR], best[best < NO_PAIR]
            if not len(symbols):
                break
        hits = np.flatnonzero(ranks == np.repeat(best, sizes))
        new = model.merged[slots[hits]]
        # Leftmost pairs win: of overlapping hits every other one merges, and only the first of the word
        # if the new symbol could merge on before the others.
        first = np.diff(word[hits], prepend=-1) != 0
        begins = first | (np.diff(hits, prepend=-2) != 1)
        place = np.arange(len(hits))
        odd = (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2
        take = first | ((odd == 0) & ~np.repeat(model.hasty[new[first]], np.diff(np.append(np.flatnonzero(first), len(hits)))))
        hits, new = hits[take], new[take]

        symbols[hits] = new
        stays = np.ones(len(symbols), bool)
        stays[hits + 1] = False
        changed = np.zeros(len(symbols), bool)
        changed[hits] = True
        symbols, word, slots, ranks, changed = (x[stays] for x in (symbols, word, slots, ranks, changed))
        again = np.flatnonzero(changed | np.append(changed[1:], False))
        inside = again[:-1] if len(again) and again[-1] == len(word) - 1 else again
        ranks[again] = NO_PAIR
        inside = inside[word[inside] == word[inside + 1]]
        slots[inside] = _pairs(model, symbols[inside], symbols[inside + 1])
        ranks[inside] = model.ranks[slots[inside]]

    if not done_symbols:
        return np.zeros(0, np.int64), lengths
    symbols, word = np.concatenate(done_symbols), np.concatenate(done_words)
    order = np.argsort(word, kind="stable")
    symbols, word = symbols[order], word[order]
    strange = np.flatnonzero((symbols < 0) | (symbols >= model.known))
    if len(strange):
        pieceless = np.flatnonzero(model.char_ids >= model.known)
        lone = dict(zip(model.char_ids[pieceless].tolist(), map(chr, pieceless.tolist())))
        spelled = [(chr(-s - 1) if s < 0 else lone[s]).encode() for s in symbols[strange].tolist()]
        width = np.ones(len(symbols), np.int64)
        width[strange] = [len(b) for b in spelled]
        at = np.repeat(np.isin(np.arange(len(symbols)), strange), width)
        symbols, word = np.repeat(symbols, width), np.repeat(word, width)
        symbols[at] = model.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return symbols, np.bincount(owner[word], minlength=len(words))


def word_blocks(words: list[str], size: int) -> Iterator[list[str]]:
    """Cut a list of words into lists of about ``size`` characters; a longer word adds its own length."""
    block = np.cumsum([len(w) for w in words]) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(words)]
    return (words[a:b] for a, b in zip(cuts, cuts[1:]))


def encode_texts(model: PieceModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, each with the end id, and how many each text has."""
    breaks = model.breaks
    split = re.compile(rf" *[^ {breaks}]+|[{breaks}]+| +" if breaks else r" *[^ ]+| +").findall
    codes: dict[str, int] = {"": 0}
    words, counts = array("i"), []
    for t in texts:
        own = split(" " + t.replace(SPACE, " ")) if t else []
        words.extend([codes.setdefault(w, len(codes)) for w in own])
        counts.append(len(own))
    found, sizes = [], []
    for block in word_blocks(list(codes), MERGED_CHARS):
        ids, lengths = encode_words(model, block)
        found.append(ids.astype(np.int32))
        sizes.append(lengths)
    ids, sizes = np.append(np.concatenate(found), np.int32(model.end)), np.append(np.concatenate(sizes), 1)
    ends = np.cumsum(counts)
    order = np.insert(np.array(words, np.int32), ends, len(codes))
    width = sizes[order]
    after = np.cumsum(width)
    # Four bytes count as many ids as a column of lists can hold.
    flat = np.repeat(((np.cumsum(sizes) - sizes)[order] - after + width).astype(np.int32), width)
    flat += np.arange(len(flat), dtype=np.int32)
    return ids[flat], np.diff(after[ends + np.arange(len(texts))], prepend=0)


def decode_ids(model: PieceModel, ids: np.ndarray, counts: np.ndarray) -> list[str]:
    """The texts of id sequences that lie end to end."""
    ends = np.cumsum(counts).tolist()
    pieces = model.texts
    texts = (b"".join([pieces[i] for i in ids[a:b].tolist()]).decode(errors="replace") for a, b in zip([0, *ends], ends))
    return [t[1:] if t[:1] == " " else t for t in texts]


def encode(docs: DataFrame, model_path: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """``docs`` with ``ids``: each whole text in the model's ids, closed by the end id.

    ``decoded`` names a further column for the text that the ids decode to.
    A NULL or empty text has the end id alone.  All other columns and repeated
    rows stay as they are; columns that already have one of the new names are
    replaced.  The model file is read once, by the caller's process.
    """
    docs = docs.drop("ids", *([decoded] if decoded else []))
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField(decoded, T.StringType())] if decoded else []
    shared = docs.sparkSession.sparkContext.broadcast(vars(load_model(model_path)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(**shared.value)
        for chunk, texts in text_chunks(batches, text, ENCODED_BYTES):
            ids, counts = encode_texts(model, [t.decode() for t in texts])
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            columns = [*chunk.columns, pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))]
            if decoded:
                columns.append(pa.array(decode_ids(model, ids, counts), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*chunk.schema.names, *(f.name for f in fields)])

    return docs.mapInArrow(run, T.StructType(docs.schema.fields + fields))
