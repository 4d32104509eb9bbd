"""Near-duplicates, repeated passages and vector search against brute force on small made-up tables."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from livearrivals.llm import simhash, substrings, topk
from livearrivals.llm.components import _link_larger, _link_smaller, connected_components
from livearrivals.llm.rolling import text_hashes

TEXTS = "doc_id long, text string, fp string, component_id int"


def made_up_texts(seed: int) -> list[tuple]:
    """Invented texts with copies, near copies, shared passages, repeats, nulls and odd white space."""
    draw = random.Random(seed)
    word = [f"w{i}" for i in range(300)]
    passage = [draw.choice(word) for _ in range(70)]
    rows = []
    for i in range(60):
        words = [draw.choice(word) for _ in range(draw.choice((1, 2, 3, 49, 50, 51, 200)))]
        if i % 4 == 0:
            at = draw.randrange(len(words) + 1)
            words[at:at] = passage[draw.randrange(12) :]
        rows.append((i * 3, draw.choice((" ", "\n", "\t ")).join(words)))
    rows += [(1000 + i, rows[i * 5][1]) for i in range(8)]
    rows += [(2000 + i, rows[59][1].replace("w1", f"v{i}", 1)) for i in range(8)]
    rows += [(3000, None), (3001, ""), (3002, " \n "), (3003, "same " * 120), (3004, "same " * 70), (3005, "é ü ß")]
    return [(i, text, "clash", 7) for i, text in rows]


def test_fingerprint_is_the_majority_of_its_shingle_hashes():
    import xxhash

    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c a", b"c a b", b"a b c")]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 4)
    assert simhash.fingerprint(b"A b\tc  a B c", 3) == expected
    assert simhash.fingerprint(b"One two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(b" \n", 3) == 0


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_close_pairs_finds_every_pair(spark, max_bits):
    draw = random.Random(max_bits)
    values = {draw.getrandbits(64) for _ in range(30)}
    for value in list(values):
        for _ in range(6):
            flipped = value
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                flipped ^= 1 << bit
            values.add(flipped)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits)
    assert {tuple(r) for r in found.collect()} == expected


def test_close_pairs_are_joined_without_a_broadcast(spark):
    found = simhash.close_pairs(spark.range(500).select(F.xxhash64("id").alias("fp")), 3)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3), (200, 201), (200, 201)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}


def test_near_duplicates_equal_brute_force(spark):
    rows = made_up_texts(1)
    prints = {i: simhash.fingerprint((text or "").encode(), 3) for i, text, *_ in rows}
    low = {i: i for i in prints}
    for _ in prints:
        low = {i: min(low[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = simhash.near_duplicates(spark.createDataFrame(rows, TEXTS)).collect()
    assert sorted((r["doc_id"], r["fp"] % 2**64, r["component_id"]) for r in found) == sorted((i, prints[i], low[i]) for i in prints)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_equal_brute_force(spark, seed):
    rows = sorted(made_up_texts(seed))
    seen, expected = {}, []
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at : at + 50]), i) < i:
                gone[at : at + 50] = [True] * 50
        expected.append((i, len(words), b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()))
    found = substrings.remove_repeats(spark.createDataFrame(rows, TEXTS).repartition(5)).collect()
    assert sorted(map(tuple, found)) == expected


def test_passages_of_rows_without_an_id_come_last(spark):
    text = " ".join(f"w{i}" for i in range(60))
    found = substrings.remove_repeats(spark.createDataFrame([(None, text), (4, text)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in found} == {None: "", 4: text}


def test_only_the_copies_among_rows_of_one_id_are_emptied(spark):
    text, other, third = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(4, text), (None, text), (None, other), (5, text), (5, third), (6, third), (7, "tail " + third)]
    found = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 9, r["kept"]) for r in found) == [(4, text), (5, ""), (5, third), (6, ""), (7, "tail"), (9, ""), (9, other)]


def test_top_products_equal_brute_force_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, draw.normal(size=20).round(1).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(30)]
    odd = [(2000, None), (2001, [0.1] * 19 + [None]), (2002, [float("nan")] * 20), (2003, [float("inf")] * 20), (None, [1.0] * 20), (2004, []), (2005, [1.0])]
    table = spark.createDataFrame(vectors + odd, "id long, vector array<double>").repartition(4)
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors}
    expected = []
    for q in [i for i in whole if i % 50 == 0]:
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    found = topk.top_products(table, table.where("id % 50 = 0"), k=5)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_products_beyond_double_precision_are_exact():
    q, x = np.array([[2.0**40, 1.0]]), np.array([[2.0**20, 1.0], [2.0**40, 0.0]])
    assert topk.products(q, x).tolist() == [[2**60 + 1, 2**63 - 1]]


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    assert topk.top_products(vectors, vectors, k=5).count() == 0


def test_digest_counts_removed_words(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(60))
    spark.createDataFrame([(1, text), (2, text + " tail"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in substrings.without_repeated_passages(spark, str(tmp_path)).collect()}
    digest = {kept: hashlib.sha256(kept.encode()).hexdigest() for kept in (text, "tail", "")}
    assert found == {1: (60, 0, digest[text]), 2: (61, 60, digest["tail"]), 3: (0, 0, digest[""])}


def test_hashes_of_whole_texts_tell_words_apart():
    dice = random.Random(8)
    letters = [b"a", b"b", b"\0", b"\xc3\xa9", b"\x1c", b"\xc2\xa0", b" ", b"\t", b"\r\n", b"word", b"x" * 8, b"y" * 61]
    texts = [b"", b" ", b"z" * 300_000, *(b"".join(dice.choices(letters, k=dice.randrange(40))) for _ in range(20_000)), b""]
    words, hashes = {}, list(text_hashes(texts))
    for text, found in zip(texts, hashes, strict=True):
        for word, value in zip(text.split(), found.tolist(), strict=True):
            assert words.setdefault(word, value) == value
    assert len(set(words.values())) == len(words) > 10_000


def test_no_table_of_near_duplicates_is_broadcast(spark):
    docs = spark.createDataFrame([(i, f"a text of its own {i % 7}") for i in range(20)], "doc_id long, text string")
    links = spark.createDataFrame([(1, 2), (2, 3), (7, 9)], "a long, b long")
    for table in (simhash.near_duplicates(docs), _link_larger(links), _link_smaller(links)):
        table.collect()
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "Broadcast" not in plan
