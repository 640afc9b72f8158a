"""Importance resampling, conversation repair and approximate neighbours against plain versions of each."""

import hashlib
import math
import random
import re
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from bimarts.llm import turns
from bimarts.llm.jobs import conversation_repair
from bimarts.llm.neighbours import nearest
from bimarts.llm.resample import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return words, [zlib.crc32(r.encode()) % 500 for r in runs]


def plain_resampling(docs, target, longest, percent, least):
    source, wanted = np.zeros(500), np.zeros(500)
    for texts, counts in ((docs, source), (target, wanted)):
        for _, text in texts:
            np.add.at(counts, plain_features(text, longest)[1], 1)
    rows = []
    for name, text in docs:
        words, own = plain_features(text, longest)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (source.sum() + 500) / ((source[b] + 1) * (wanted.sum() + 500)))) for b in own
        ]
        h = int(hashlib.sha256(f"7:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append((name, len(words), len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    ranks = {r[0]: place + 1 for place, r in enumerate(able[: len(able) * percent // 100])}
    return {(*r, ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, longest):
    rng = random.Random(4)
    words = ["Red", "blue", "ÉTÉ", "日本", "x1", "y" * 70, "y" * 71, "green,", "...", "a\x00b", "A-B"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 12)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "..."), (None, "red blue red blue"), (403, "blue " * 5000)]
    target = [(0, "red x1 x1 日本"), (1, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("key", F.lit("other")).repartition(3)
    got = resample(table, spark.createDataFrame(target, "item_id long, text string"), longest, 500, 30, 4, 7)
    assert {tuple(r) for r in got.collect()} == plain_resampling(docs, target, longest, 30, 4)


def test_resampling_of_nothing_draws_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r["rank"] for r in resample(one, empty, least_words=1, percent=100).collect()] == [1]


def every_repair(rows):
    """The cheapest edits by trying all of them; rows are initial, removed, truncated."""
    found = []

    def go(at, edits, roles, cost):
        if cost > 4 * len(rows):
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if len(edits) < 2 * len(rows) + 2:
            for role in "ua":
                go(at, edits + "I", roles + role, cost + 3)
        if at < len(rows):
            initial, removed, truncated = rows[at]
            go(at + 1, edits + "D", roles, cost + 4)
            if not removed:
                go(at + 1, edits + "K", roles + initial, cost + 3 * truncated)
                for role in "ua":
                    go(at + 1, edits + "R", roles + role, cost + 3 + 3 * truncated)

    go(0, "", "", 0)
    return min(found)


def searched(rows):
    search = turns.Search()
    for row in rows:
        search.add(*row)
    return search.finish()


def test_cheapest_edits_equal_trying_all():
    kinds = [(i, r, t) for i, r, t in product("sua?", (False, True), (False, True)) if not (r and (t or i != "u"))]
    for length in range(3):
        for rows in product(kinds, repeat=length):
            assert searched(rows) == every_repair(rows), rows
    rng = random.Random(5)
    for _ in range(60):
        rows = rng.choices(kinds, k=rng.randint(3, 4))
        assert searched(rows) == every_repair(rows), rows


def test_edits_of_long_conversations_equal_a_search_that_keeps_whole_edits(monkeypatch):
    monkeypatch.setattr(turns, "BLOCK_ROWS", 16)
    rng = random.Random(6)
    for roles in ("ua", "ua?", "uuuas?"):
        rows = [(rng.choice(roles), rng.random() < 0.1, rng.random() < 0.3) for _ in range(400)]
        best = {"": (0, "")}
        for initial, removed, truncated in rows:
            for _ in range(2):
                for last, (cost, edits) in list(best.items()):
                    new = turns.FOLLOWS[last]
                    best[new] = min(best.get(new, (cost + 3, edits + "I")), (cost + 3, edits + "I"))
            after = {}
            for last, (cost, edits) in best.items():
                options = [(last, cost + 4, edits + "D")]
                if not removed:
                    options.append((turns.FOLLOWS[last], cost + 3 + 3 * truncated, edits + "R"))
                    if initial == turns.FOLLOWS[last] or (last, initial) == ("", "s"):
                        options.append((initial, cost + 3 * truncated, edits + "K"))
                for new, price, text in options:
                    after[new] = min(after.get(new, (price, text)), (price, text))
            best = after
        ends = [(cost + 3 * len(turns.ENDINGS[last]), edits + turns.ENDINGS[last]) for last, (cost, edits) in best.items()]
        assert searched(rows) == min(ends)


def test_conversations_are_judged_and_repaired_across_batches(spark):
    # Made-up chat turns with faults put in on purpose.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "cut off"), (2, 5, "user", " \n"),
        (3, None, None, None), (3, 7, "assistant", "A."),
        (None, 1, "user", "Nobody's."),
    ]
    rows += [(4, i, "ua"[i % 2] + "x", f"{i}.") for i in range(500)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit(0))
    named = table.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r.conv_id: tuple(r)[1:] for r in conversation_repair(table.repartition(5), named).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hi?", "assistant:Hello.")),
        2: (2, 1, 1, 1, 1, 11, "KDKD", sha("user:One.", "assistant:cut off")),
        3: (0, 1, 0, 0, 1, 7, "DIK", sha("user:", "assistant:A.")),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:Nobody's.", "assistant:")),
        4: (0, 0, 0, 0, 0, 0, "K" * 500, sha(*(f"{'ua'[i % 2]}x:{i}." for i in range(500)))),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
    }
    assert conversation_repair(table.limit(0), named.limit(0)).count() == 0


@pytest.mark.parametrize("axes", [1, 2])
def test_nearest_vectors_are_found_with_exact_scores(spark, axes):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 24))
    points = np.concatenate([rng.normal(size=(700, 24)), centres[rng.integers(0, 40, 700)] + rng.normal(size=(700, 24)) / 4])
    points[300:340] = 2 * points[300]  # copies, of which those with the smallest ids count
    points = points.astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1400, None), (1450, [0.0] * 24), (1500, [float("nan")] * 24), (1550, [1.0, None]), (1600, []), (None, [1.0] * 24)]
    odd += [(1650, [1.0, 2.0]), (1651, [3.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(1)).repartition(5)
    got = {}
    for r in nearest(table, F.col("vec_id") % 50 == 0, k=5, axes=axes).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.pop(1650) == [(1651, pytest.approx(5 / math.sqrt(50)))]
    assert sorted(got) == list(range(0, 1400, 50))
    exact = points.astype(float) / np.linalg.norm(points.astype(float), axis=1)[:, None]
    hits = 0
    for q, found in got.items():
        scores = exact @ exact[q]
        scores[q] = -2
        assert all(abs(scores[i] - s) < 1e-12 for i, s in found)
        assert [(-round(s, 12), i) for i, s in found] == sorted((-round(s, 12), i) for i, s in found)
        hits += len({i for i, _ in found} & set(np.lexsort([np.arange(1400), -np.round(scores, 12)])[:5].tolist()))
    assert hits >= 0.9 * 5 * len(got)
    assert [i for i, _ in got[300]] == [301, 302, 303, 304, 305]


def test_the_number_of_vectors_does_not_change_how_they_are_searched(spark, monkeypatch):
    points = np.random.default_rng(5).normal(size=(600, 16)).astype(np.float32)
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")

    def found():
        return sorted(map(tuple, nearest(table, F.col("vec_id") % 5 == 0, recall=0.6).collect()))

    expected = found()
    monkeypatch.setattr(type(table), "count", lambda self: 1 << 40)  # a table that claims to be huge
    assert found() == expected


def test_few_vectors_find_all_others(spark):
    rows = [(i * 50, [float(i), 1.0, -1.0]) for i in range(4)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    assert got.groupBy("query_id").count().filter("count = 3").count() == 4
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
