"""Replies linked by what they quote, and conversations without the quotes.

Each line of a message has a quote level, the number of its leading ``>``
marks.  Lines without one are the message's own.  Neighbouring lines of one
level form a passage.  Passages are compared by hashes of short runs of words,
whatever their case, punctuation and line breaks, so that a quote is found
although a mail program wrapped it anew or someone shortened it.  The original
of a passage is the earlier message that most of its runs stood in last, and a
message replies to the latest original that it quotes at the first level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bimarts.llm.text import WORD_BYTES, find_words, hash_windows, hash_words, stored, text_chunks, within

# Words of a run.  A passage or line of fewer words is compared whole.
RUN = 5
_MARKS = re.compile(r"((?:[ \t]*>)+)[ \t]?")
# The line that mail programs put above a quote.
_ATTRIBUTION = re.compile(r"On .{1,200} wrote:\s*")
_KEY = ["conv_id", "turn"]


def parse(text: str) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and its quoted passages with their levels."""
    own, passages, before = [], [], 0
    for line in text.replace("\r\n", "\n").split("\n"):
        marks = _MARKS.match(line)
        level = marks.group(1).count(">") if marks else 0
        if not level:
            own += [] if _ATTRIBUTION.fullmatch(line) else [line]
        elif level == before:
            passages[-1][1].append(line[marks.end() :])
        else:
            passages.append((level, [line[marks.end() :]]))
        before = level
    return "\n".join(own).strip("\n"), [(level, " ".join(lines)) for level, lines in passages if any(x.strip() for x in lines)]


def run_hashes(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of RUN words, or of all words if there are fewer, and the piece that each is from."""
    data, starts, ends, counts = find_words([p.lower().encode() for p in pieces], WORD_BYTES)
    words, piece = hash_words(data, starts, ends), np.repeat(np.arange(len(pieces)), counts)
    begins = np.cumsum(counts) - counts
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for length in range(1, RUN + 1):
        at = np.flatnonzero(within(counts, RUN)) if length == RUN else begins[counts == length]
        found.append((hash_windows(words, length)[at] if len(at) else found[0][0], piece[at]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _parse_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, texts in text_chunks(batches):
        there = chunk.column("text").is_valid().to_pylist()
        parsed = [parse(t.decode()) for t in texts]
        said, quoted = [set() for _ in texts], [[] for _ in texts]
        # Short lines of a message are compared whole, too: they are what short quotes repeat.
        own = [(i, piece) for i, (text, _) in enumerate(parsed) for piece in {text, *text.split("\n")}]
        for value, piece in zip(*(x.tolist() for x in run_hashes([p for _, p in own]))):
            said[own[piece][0]].add(value)
        passages = [(i, n, level, text) for i, (_, found) in enumerate(parsed) for n, (level, text) in enumerate(found)]
        for value, piece in sorted(set(zip(*(x.tolist() for x in run_hashes([p[3] for p in passages]))))):
            i, n, level, _ = passages[piece]
            quoted[i].append({"passage": n, "level": level, "run": value - (1 << 63)})
        kinds = pa.struct([("passage", pa.int32()), ("level", pa.int32()), ("run", pa.int64())])
        columns = {
            "text": pa.array([text if known else None for known, (text, _) in zip(there, parsed)], pa.string()),
            "n_quoted": pa.array([len(found) for _, found in parsed], pa.int32()),
            "said": pa.array([sorted(v - (1 << 63) for v in values) for values in said], pa.list_(pa.int64())),
            "quoted": pa.array(quoted, pa.list_(kinds)),
        }
        kept = [chunk.column(c) for c in (*_KEY, "role")]
        yield pa.RecordBatch.from_arrays([*kept, *columns.values()], [*_KEY, "role", *columns])


def link_quotes(messages: DataFrame) -> DataFrame:
    """Per message its own text, what it replies to, and its place in the thread.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Returns these, with
    the quotes cut out of ``text``, and ``reply_to`` (the turn replied to, NULL
    for a message that quotes nothing known), ``thread`` (the turn at the top
    of its chain of replies), ``depth`` (replies above it), ``n_quoted`` and
    ``n_linked`` (quoted passages, and those whose original was found).  Sorted by
    ``thread`` and ``turn``, every message follows the one it replies to.

    A NULL text stays NULL.  Messages without a turn or conversation start
    their own threads.  Repeated rows stay repeated; rows that share turn and
    conversation count as one message in the links.
    """
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    kinds = "text string, n_quoted int, said array<long>, quoted array<struct<passage: int, level: int, run: long>>"
    parsed = stored(rows.mapInArrow(_parse_messages, f"conv_id long, turn long, role string, {kinds}"), "parsed-messages")

    named = parsed.filter("conv_id is not null and turn is not null")
    said = named.select(*_KEY, F.explode("said").alias("run")).withColumn("original", F.col("turn"))
    quoted = named.select(*_KEY, F.explode("quoted").alias("q")).select(*_KEY, "q.*")
    # Going through the messages in order, each quoted run sees the message that said it last.
    before = Window.partitionBy("conv_id", "run").orderBy("turn", F.col("original").isNotNull())
    both = said.unionByName(quoted, allowMissingColumns=True).withColumn("original", F.last("original", True).over(before))
    runs = both.filter("passage is not null and original is not null")
    votes = runs.groupBy(*_KEY, "passage", "level", "original").count()
    found = votes.groupBy(*_KEY, "passage", "level").agg(F.max(F.struct("count", "original")).alias("best"))
    links = found.groupBy(_KEY).agg(
        F.max(F.when(F.col("level") == 1, F.col("best.original"))).alias("reply_to"), F.countDistinct("passage").alias("n_linked")
    )
    links = stored(links, "quote-links")
    threads = _threads(links.filter("reply_to is not null").select(*_KEY, "reply_to"))
    return (
        parsed.join(links, _KEY, "left")
        .join(threads, _KEY, "left")
        .select(
            *_KEY,
            "role",
            "text",
            "reply_to",
            F.coalesce("thread", "turn").alias("thread"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            "n_quoted",
            F.coalesce("n_linked", F.lit(0)).alias("n_linked"),
        )
    )


def _threads(replies: DataFrame) -> DataFrame:
    """The top message and the depth of every reply.

    Each round doubles the distance looked upwards; replies that have reached their top wait for the others.
    """
    at = stored(replies.select(*_KEY, F.col("reply_to").alias("thread"), F.lit(1).alias("depth"), F.lit(True).alias("open")), "threads")
    while not at.filter("open").isEmpty():
        above = at.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"))
        moving = at.filter("open").join(above, ["conv_id", "thread"], "left").select(
            *_KEY,
            F.coalesce("higher", "thread").alias("thread"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("higher").isNotNull().alias("open"),
        )
        at = stored(at.filter("not open").union(moving), "threads")
    return at.drop("open")
