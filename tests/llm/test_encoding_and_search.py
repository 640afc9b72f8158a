"""Piece encoding against the library, top-k search and leak search against brute force."""

import os
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from bimarts.llm import leaks
from bimarts.llm.jobs import exact_top_k
from bimarts.llm.leaks import find_leaks
from bimarts.llm.nearest import top_k
from bimarts.llm.pieces import decode_ids, encode, encode_texts, load_model


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_equal_the_library(model_path):
    source = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rng = random.Random(2)
    letters = "aaabehint \n\t  ▁<>0x😀é́​漢字\x00\xa0ingthan-_==##**"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 80))) for _ in range(3000)]
    texts += ["", " ", "a" * 3000, " " * 300, "=-" * 900, "ab" * 900, "</s> <s> <0x0A>"]
    ids, counts = encode_texts(load_model(model_path), texts)
    expected = source.encode(texts, add_eos=True)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert decode_ids(load_model(model_path), ids, counts) == source.decode(expected)


def test_very_long_runs_without_a_blank_equal_the_library(model_path):
    source = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rng = random.Random(3)
    texts = ["".join(rng.choices(letters, k=160_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "abcABC0123+/xyzXYZ")]
    ids, counts = encode_texts(load_model(model_path), texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == source.encode(texts, add_eos=True)


def test_encoding_needs_little_memory_beside_the_texts(model_path):
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("aeinorstlm", k=9)) for _ in range(200)) for _ in range(1500)]
    model = load_model(model_path)
    tracemalloc.start()
    try:
        ids, counts = encode_texts(model, texts)
        encoding = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        before = tracemalloc.get_traced_memory()[0]
        assert decode_ids(model, ids, counts) == texts
        decoding = tracemalloc.get_traced_memory()[1] - before
    finally:
        tracemalloc.stop()
    size = sum(map(len, texts))
    assert encoding < 30 * size and decoding < 4 * size


def test_encoding_keeps_rows_and_columns(spark, model_path):
    docs = spark.createDataFrame([(1, "a b", "old"), (1, "a b", "old"), (2, None, None)], "doc_id long, text string, ids string")
    got = encode(docs, model_path, decoded="back").collect()
    assert sorted((r.doc_id, r.ids[-1], r.back) for r in got) == [(1, 2, "a b"), (1, 2, "a b"), (2, 2, "")]


def test_top_k_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-9, 9, 6)]) for i in range(700)]
    rows += [(i, rows[3][1]) for i in range(700, 760)]  # many equal vectors
    odd = [(800, None), (801, [1.0, None]), (802, [float("nan")] * 6), (803, [float("inf")] * 6), (804, [2.0]), (850, [3.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>").repartition(4)
    got = sorted(tuple(r) for r in top_k(vectors, F.col("vec_id") % 50 == 0, 5).collect())
    expected = []
    for q, v in rows + [(850, [3.0])]:
        others = [(i, w) for i, w in rows + odd[-2:] if i != q and len(w) == len(v)]
        best = sorted((-int(np.dot(v, w)), i) for i, w in others)[:5] if q % 50 == 0 else []
        expected += [(q, place + 1, i, -score) for place, (score, i) in enumerate(best)]
    assert got == sorted(expected)


def test_top_k_finds_vectors_behind_many_copies_and_repeated_ids(spark):
    # Row 0 is repeated more often than there are places; the ones behind it must still be found.
    rows = [(0, [3.0, 4.0])] * 30 + [(i, [3.0, 4.0]) for i in range(1, 40)] + [(90, [3.0, 3.0])] * 3 + [(100, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>").coalesce(1)
    got = sorted(tuple(r) for r in top_k(vectors, F.col("vec_id") % 100 == 0, 5).collect())
    assert got == [(0, n, n, 25) for n in range(1, 6)] + [(100, n, 0, -3) for n in range(1, 6)]


def test_top_k_job_leaves_out_vectors_that_are_not_finite(spark, tmp_path):
    odd = [(50, [float("nan"), 1.0]), (51, [float("inf"), 1.0]), (52, [1.0, float("-inf")]), (53, [None, 1.0]), (54, None)]
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, [-1.0, 0.25])] + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(tuple(r) for r in exact_top_k(spark, str(tmp_path)).collect())
    assert got == [(0, 1, 1, 256 * 128 + 128 * 128), (0, 2, 2, -256 * 256 + 128 * 64)]


def test_leaks_survive_substitutions_and_nothing_else_is_found(spark):
    rng = random.Random(4)

    def text(n):
        return [f"t{rng.randint(0, 5000)}" for _ in range(n)]

    items = {1: text(30), 2: text(15), 3: text(9), 4: text(3)}
    swapped = list(items[1])
    swapped[9] = swapped[21] = "other"
    half = items[2][:7] + text(8)
    bodies = {1: items[1], 2: swapped, 3: half, 4: items[2], 5: items[3], 6: items[4], 7: text(400)}
    rows = [(k, " ".join(text(20)) + ". " + ", ".join(b).upper() + "! " + " ".join(text(20))) for k, b in bodies.items()]
    docs = spark.createDataFrame(rows + [(8, None), (9, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()] + [(5, None)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.n_agree) for r in find_leaks(docs, benchmark).collect())
    assert got == [(1, 1, 30), (2, 1, 28), (4, 2, 15), (5, 3, 9)]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_in_capitals_with_accents_are_found(spark):
    item = "el niño pidió más café según la canción y después cantó über die straße où l'été était déjà là"
    docs = spark.createDataFrame([(1, f"Hoy: {item.upper()}!"), (2, item)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(7, item.capitalize())], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.share) for r in found.collect()) == [(1, 7, 1.0), (2, 7, 1.0)]


def test_items_in_scripts_without_spaces_are_found(spark):
    item = "小明有五个苹果，他给了小红两个，又买了三个，现在他有几个苹果？"
    thai = "วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะกันเถอะ"
    texts = [f"题目：{item}答案是六。", item.replace("苹果", "橘子"), "今天天气很好，我们去公园散步吧。" * 3, f"ก {thai} ข"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(1, item), (2, thai)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (1, 1), (3, 2)]


def test_a_document_that_holds_a_benchmark_with_a_common_opening_is_searched_quickly():
    rng = random.Random(9)
    opening = [f"s{i}" for i in range(8)]
    items = [opening + [f"t{rng.randint(0, 9000)}" for _ in range(25)] for _ in range(2000)]
    hashed = [(k, leaks.hash_words(*leaks.find_words([" ".join(w).encode()], leaks.WORD_BYTES)[:3])) for k, w in enumerate(items)]
    text = " ".join(" ".join(item) for item in items).encode()
    own, item, matches = leaks.overlaps(leaks.seed_index(hashed), [text], 0.8)
    assert item.tolist() == list(range(2000)) and set(matches.tolist()) == {33}


def _found(item, bodies):
    """The bodies in which ``item`` is found, with the agreeing words."""
    index = leaks.seed_index([(1, leaks.hash_words(*leaks.find_words([" ".join(item).encode()], leaks.WORD_BYTES)[:3]))])
    places, _, matches = leaks.overlaps(index, [" ".join(["a", *body, "z"]).encode() for body in bodies], 0.8)
    return dict(zip(places.tolist(), matches.tolist()))


def test_a_fifth_of_the_words_may_be_substituted_anywhere():
    for n in [*range(8, 21), 30, 59, 200]:
        item, most = [f"w{i}" for i in range(n)], n // 5
        if n <= 20:
            swaps = list(combinations(range(n), most))
        else:
            swaps = [range(first, n, 5)[:most] for first in range(5)] + [random.Random(i).sample(range(n), most) for i in range(300)]
        found = _found(item, [["x" if i in swap else w for i, w in enumerate(item)] for swap in map(set, swaps)])
        assert found == dict.fromkeys(range(len(swaps)), n - most)


def test_parts_and_items_with_words_added_or_left_out_are_found():
    for n in (15, 20, 59):
        item = [f"w{i}" for i in range(n)]
        bodies = [item[: n // 2] + ["x"] + item[n // 2 :], item[: n // 2] + item[n // 2 + 1 :]]
        bodies += [["x", *item[:5], "x", "x", *item[5:9], *item[10:]], item[:7] + ["y"] * 40 + item[7:12]]
        # An alignment without gaps is enough for the longest item in the third text.
        assert _found(item, bodies) == {0: n, 1: n - 1, 2: n - 1 if n < 59 else 49}
    assert _found(item, [item[7:52], item[20:33], item[20:32], item[:13], item[-13:]]) == {0: 45, 1: 13, 3: 13, 4: 13}


def test_wording_shared_by_many_items_is_checked_in_parts(monkeypatch):
    rng = random.Random(6)
    shared = [f"s{i}" for i in range(12)]
    items = [shared + [f"t{rng.randint(0, 5000)}" for _ in range(10)] for _ in range(60)]
    texts = [" ".join(items[7] + shared * 3).encode(), b"", " ".join(items[50]).encode()]
    hashed = [(k, leaks.hash_words(*leaks.find_words([" ".join(w).encode()], leaks.WORD_BYTES)[:3])) for k, w in enumerate(items)]
    monkeypatch.setattr(leaks, "COMPARED_TOKENS", 100)
    found = leaks.overlaps(leaks.seed_index(hashed), texts, 0.8)
    assert sorted(zip(*(x.tolist() for x in found))) == [(0, 7, 22), (2, 50, 22)]
