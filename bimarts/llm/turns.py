"""Repair of conversations: find broken turns and the cheapest edits that make the roles alternate again.

A repaired conversation is empty, or an optional system turn followed by pairs
of user and assistant turns.  Its turns are kept, given another role, deleted or
inserted.  The search for the cheapest edits streams through the conversations:
rows are partitioned by conversation and sorted by turn, and the state of the
search is carried from one Arrow batch to the next.  All it remembers of a row
is two bytes, the backpointers of its step, which are packed in blocks once a
conversation gets long.  Texts are read a second time to apply the edits, so no
conversation is ever held whole.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States are named by the initial of the last role written; this is the role that has to follow.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# What is missing to end in each state.
ENDINGS = {"": "", "a": "", "u": "I", "s": "II"}
# A state this much dearer than the cheapest one can never catch up: two inserts and a deletion reach any other.
TOO_DEAR = 12
BLOCK_ROWS = 1 << 16
OUTPUT_ROWS = 5000
_SPACES = " \t\n\x0b\x0c\r"


def _classified(turns: DataFrame, key: str) -> DataFrame:
    """One short row per turn: its conversation as text, its place, the initial of its role and its faults."""
    role, text = _filled("role"), _filled("text")
    end = F.substring(F.rtrim(text, F.lit(_SPACES)), -1, 1)
    return turns.select(
        F.col(key).cast("string").alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        *_content(role, text),
        F.substring(role, 1, 1).alias("initial"),
        (end == "").alias("is_blank"),
        (~end.isin(".", "!", "?")).alias("is_truncated"),
    )


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def _content(role: Column, text: Column) -> list[Column]:
    """128 bits that stand for role and text, and put turns of the same number in order."""
    return [F.xxhash64(role, text).alias("content"), F.xxhash64(F.lit(1), text, role).alias("content_2")]


# Turns without a number come first.
_ORDER = ["turn", "content", "content_2"]


@lru_cache(maxsize=None)
def advance(states: tuple, initial: str, removed: bool, truncated: bool) -> tuple[tuple, tuple, int]:
    """One turn's step of the search.

    ``states`` are pairs of last role and extra cost, in the alphabetical order of the edits that lead to them.
    Returns the new states in that order, where each came from and by which edits, and what all of them cost.
    """
    best = {}
    for place, (last, cost) in enumerate(states):
        for inserts in range(3):
            options = [("D", last, DELETE)]
            if not removed:
                extra = TRUNCATED if truncated else 0
                options.append(("R", FOLLOWS[last], RETYPE + extra))
                if initial == FOLLOWS[last] or (initial == "s" and last == ""):
                    options.append(("K", initial, extra))
            for edit, role, price in options:
                found = (cost + inserts * INSERT + price, place, "I" * inserts + edit)
                best[role] = min(best.get(role, found), found)
            last = FOLLOWS[last]
    least = min(cost for cost, _, _ in best.values())
    kept = sorted((place, edits, cost - least, role) for role, (cost, place, edits) in best.items() if cost - least <= TOO_DEAR)
    return tuple((role, cost) for _, _, cost, role in kept), tuple((place, edits) for place, edits, _, _ in kept), least


class Search:
    """The cheapest edits of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.states, self.cost = (("", 0),), 0
        self.steps, self.numbers = [], {}
        self.current, self.packed = array("H"), []

    def add(self, initial: str, removed: bool, truncated: bool) -> None:
        self.states, step, cost = advance(self.states, initial, removed, truncated)
        self.cost += cost
        if step not in self.numbers:
            self.numbers[step] = len(self.steps)
            self.steps.append(step)
        self.current.append(self.numbers[step])
        if len(self.current) == BLOCK_ROWS:
            self.packed.append(zlib.compress(self.current.tobytes(), 1))
            self.current = array("H")

    def finish(self) -> tuple[int, str]:
        """The cost and the initials of the edits: Keep, Rerole, Delete, Insert."""
        extra, place = min((cost + INSERT * len(ENDINGS[last]), place) for place, (last, cost) in enumerate(self.states))
        edits = [ENDINGS[self.states[place][0]]]
        for block in [self.current, *reversed(self.packed)]:
            for number in reversed(block if isinstance(block, array) else array("H", zlib.decompress(block))):
                place, edit = self.steps[number][place]
                edits.append(edit)
        return self.cost + extra, "".join(reversed(edits))


def audit(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``key``, ``turn``, ``role``, ``text``).

    Turns go by their number, those without one first; equal numbers are put in an order that depends on role and
    text only.  Each turn has at most one fault: ``blank`` (only white space), ``duplicate`` (role and text stood
    earlier in the conversation) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).  ``gaps`` are missing
    turn numbers, ``illegal`` neighbours whose roles may not follow each other.

    Keeping a turn is free, another role costs 3, deletion 4, an inserted empty turn 3, and a truncated turn that
    stays 3.  Blank and duplicate turns must go.  ``audit`` has the initials of the cheapest edits in order, the
    alphabetically first of equally cheap ones, and ``cost`` their sum.  A NULL role or text is read as one space;
    turns without a conversation form one of their own.
    """
    same = Window.partitionBy("conversation", "content", "content_2").orderBy("turn")
    rows = (
        _classified(turns, key)
        .repartition("conversation")
        .withColumn("is_repeated", F.row_number().over(same) > 1)
        .sortWithinPartitions("conversation", *_ORDER)
        .select(
            "conversation", F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"),
            "initial", "is_blank", "is_repeated", "is_truncated",
        )
    )
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = rows.mapInPandas(_audit_partition, "conversation string, " + ", ".join(f"{n} long" for n in names) + ", audit string")
    return found.select(F.col("conversation").cast(turns.schema[key].dataType).alias(key), *names, "audit")


def _audit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out, current, search = [], None, None
    columns = ["conversation", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def closed() -> tuple:
        gaps = previous - lowest + 1 - distinct if distinct else 0
        return current, gaps, *faults, illegal, *search.finish()

    for batch in batches:
        for name, numbered, turn, initial, blank, repeated, truncated in zip(*[batch[c].tolist() for c in batch.columns]):
            if search is None or name != current:
                if search is not None:
                    out.append(closed())
                current, search, faults = name, Search(), [0, 0, 0]
                illegal, distinct, lowest, previous, before = 0, 0, turn, None, None
            if numbered and turn != previous:
                lowest, previous, distinct = (turn if not distinct else lowest), turn, distinct + 1
            if blank or repeated or truncated:
                faults[0 if blank else 1 if repeated else 2] += 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            search.add(initial if initial in FOLLOWS else "?", blank or repeated, truncated)
        if len(out) >= OUTPUT_ROWS:
            yield pd.DataFrame(out, columns=columns)
            out = []
    if search is not None:
        out.append(closed())
    yield pd.DataFrame(out, columns=columns)


def repair(turns: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns of all conversations after the edits of ``audits``, the result of :func:`audit` on the same turns.

    Returns ``key``, ``place`` (from 1), ``role`` and ``text``.  The rows of a conversation stand together and in
    order within one partition.  Conversations of which nothing is left have no row.
    """
    role, text = _filled("role"), _filled("text")
    rows = turns.select(
        F.col(key).cast("string").alias("conversation"), F.lit(True).alias("is_turn"),
        F.col("turn").cast("long").alias("turn"), *_content(role, text), role.alias("role"), text.alias("text"),
    )
    nothing = [F.lit(None).cast("long").alias(c) for c in ("turn", "content", "content_2")]
    edits = audits.select(
        F.col(key).cast("string").alias("conversation"), F.lit(False).alias("is_turn"), *nothing,
        F.lit("").alias("role"), F.col("audit").alias("text"),
    )
    both = edits.unionByName(rows).repartition("conversation").sortWithinPartitions("conversation", "is_turn", *_ORDER)
    repaired = both.select("conversation", "is_turn", "role", "text").mapInPandas(
        _repair_partition, "conversation string, place long, role string, text string"
    )
    return repaired.select(F.col("conversation").cast(turns.schema[key].dataType).alias(key), "place", "role", "text")


def _repair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, edits, at, last, place = None, "", 0, "", 0
    out: list[tuple] = []

    def insert() -> None:
        nonlocal at, last, place
        while at < len(edits) and edits[at] == "I":
            last, at, place = FOLLOWS[last], at + 1, place + 1
            out.append((current, place, ROLES[last], ""))

    for batch in batches:
        for name, is_turn, role, text in zip(*[batch[c].tolist() for c in batch.columns]):
            if not is_turn:
                insert()
                current, edits, at, last, place = name, text, 0, "", 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            last = role[0] if edit == "K" else FOLLOWS[last]
            place += 1
            out.append((name, place, role if edit == "K" else ROLES[last], text))
        yield pd.DataFrame(out, columns=["conversation", "place", "role", "text"])
        out.clear()
    insert()
    yield pd.DataFrame(out, columns=["conversation", "place", "role", "text"])


def digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, straight from the result of :func:`repair`."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            out = []
            for name, place, role, text in zip(*[batch[c].tolist() for c in batch.columns]):
                if place == 1:
                    if digest:
                        out.append((current, digest.hexdigest()))
                    current, digest = name, hashlib.sha256()
                digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
            yield pd.DataFrame(out, columns=["conversation", "sha256"])
        yield pd.DataFrame([(current, digest.hexdigest())] if digest else [], columns=["conversation", "sha256"])

    rows = repaired.select(F.col(key).cast("string").alias("conversation"), "place", "role", "text")
    found = rows.mapInPandas(run, "conversation string, sha256 string")
    return found.select(F.col("conversation").cast(repaired.schema[key].dataType).alias(key), "sha256")
