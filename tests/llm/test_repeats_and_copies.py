"""Passage removal and near-copy groups against brute force on texts made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from bimarts.llm.repeats import drop_repeats
from bimarts.llm.simhash import components, forest_components, near_duplicates


def _texts() -> list:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    base = rng.choices(words, k=300)
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 120))) for _ in range(40)]
    texts += [f"{texts[i]}\n{passage}  {texts[i + 1]}" for i in range(8)] + [passage, passage, f" {passage}\t{passage} "]
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 300, 12)]
    return texts + [None, "", "   ", "one", "x " * 90, "É é É", "The the THE", "long" * 5000]


def _same_as_counting(rows, window):
    times = Counter(tuple(w[i : i + window]) for w in rows.values() for i in range(len(w) - window + 1))
    out = {}
    for key, w in rows.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if times[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out[key] = len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]
    return out


@pytest.mark.parametrize("window", [1, 2, 5, 35])
def test_removed_words_match_counting_every_window(spark, window):
    texts = dict(enumerate(_texts()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in drop_repeats(docs, window).collect()}
    assert got == _same_as_counting({k: (t or "").encode().split() for k, t in texts.items()}, window)


def test_other_columns_and_unrepeated_texts_stay(spark):
    docs = spark.createDataFrame([(1, " a\n b ", 7, "x"), (2, None, None, None)], "doc_id long, text string, n_words long, block string")
    got = sorted(map(tuple, drop_repeats(docs, 2).select("doc_id", "text", "block", "n_words", "n_removed").collect()))
    assert got == [(1, " a\n b ", "x", 2, 0), (2, None, None, 0, 0)]
    assert drop_repeats(docs.limit(0)).count() == 0


def _print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_groups_match_comparing_all_pairs(spark):
    texts = dict(enumerate(_texts(), 10))
    prints = {k: _print(t) for k, t in texts.items()}
    group = {k: k for k in texts}
    for a, b in combinations(sorted(texts), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {k: (prints[k], group[k]) for k in texts}
    assert len(set(group.values())) < len(group) - 20
    assert near_duplicates(docs.limit(0)).count() == 0


def test_trees_find_every_neighbour():
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 1 << 12, 600).astype(np.uint64) * np.uint64(3))
    labels = forest_components(prints, np.zeros(len(prints), np.int64), 2)
    expected = np.arange(len(prints))
    for a, b in combinations(range(len(prints)), 2):
        if int(prints[a] ^ prints[b]).bit_count() <= 2 and expected[a] != expected[b]:
            expected[expected == max(expected[a], expected[b])] = min(expected[a], expected[b])
    assert (labels == expected).all()


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "src long, dst long")).collect() if r.node != r.root}
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(200, 230)}}
