"""Token files, token links and source divergence against plain versions of each, on small made-up texts."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from livearrivals.llm import divergence, simple8b, token_files, token_links
from livearrivals.llm.byte_tokens import ByteVocabulary, byte_letters
from livearrivals.llm.columns import Shared

#: Odd texts: null, empty, white space of many kinds, special tokens, other scripts, one very long word, repeats.
ODD = [None, "", " ", " \n\t ", "It's 12 <|endoftext|>x  <|endoftext|> a\xa0b \x85 \x1c q", "́ é ΑΣ İx ▁ \x00", "x" * 50_000, "the the the", "the the the",
       "日本語 テキスト!?", "a  b   c\n\n  d", "A long line of plain words, repeated. " * 500]
SCHEMA = "doc_id long, text string, tokens int, file string"


@pytest.fixture(scope="module")
def rows():
    return [*enumerate(ODD), (7, ODD[7]), (None, "no id"), (None, "none either")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, text, 0, "other") for i, text in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def by_id(rows):
    return sorted(map(tuple, rows), key=lambda row: [(x is not None, x) for x in row])


@pytest.mark.parametrize("plain", [False, True])
def test_chunks_give_the_tokens_of_whole_texts(folder, plain):
    vocabulary, dice = ByteVocabulary(os.path.join(folder, "byte_bpe_50k.json"), plain), random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "b", "'s", "'", "12", "é", "\xa0", "　", " ", "<|endoftext|>", "<|", "|>", "日本", " the", ".", "\x1c", "\x85", "​", "İ", "\x00"]
    texts = [x or "" for x in ODD] + ["".join(dice.choices(parts, k=dice.randrange(14))) for _ in range(5000)]
    for text, ids in zip(texts, vocabulary.encode([x.encode() for x in texts]), strict=True):
        assert ids.tolist() == vocabulary.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_forgetting_rare_chunks_changes_no_token(folder, monkeypatch):
    monkeypatch.setattr("livearrivals.llm.byte_tokens.MOST_CHUNKS", 20)
    vocabulary = ByteVocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    for i in range(30):
        text = " ".join(f"w{j} the" for j in range(i, i + 9))
        assert vocabulary.encode([text.encode()])[0].tolist() == vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(vocabulary.known) < 60


def test_simple8b_gives_all_values_back():
    dice = np.random.default_rng(3)
    for n in (0, 1, 59, 1023, 1024, 1025, 5000):
        for bits in (1, 7, 16, 60, 61, 64):
            values = dice.integers(0, 2**64, n, dtype=np.uint64, endpoint=False) >> dice.integers(64 - bits, 64, n).astype(np.uint64)
            packed = simple8b.pack(values)
            assert (simple8b.unpack(packed) == values).all()
            assert len(packed.offsets) == -(-n // simple8b.BLOCK_VALUES) + 1
    assert len(simple8b.pack(np.ones(1020, np.uint64)).words) == 17


def test_token_files_hold_every_document_in_order(spark, docs, rows, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "RECORD_BYTES", 1000)
    monkeypatch.setattr(token_files, "RECORDS_IN_FILE", 2)
    path = os.path.join(folder, "byte_bpe_50k.json")
    library, files = Tokenizer.from_file(path), str(tmp_path / "files")
    token_files.write_tokens(docs, path, files, end_id=2)
    found = sorted(token_files.token_places(spark, files).collect(), key=lambda row: row["start"])
    ids = {(i, text): library.encode(text or "", add_special_tokens=False).ids + [2] for i, text in rows}
    assert [row["doc_id"] for row in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    start = 0
    for row in found:
        assert row["start"] == start
        assert (row["n_tokens"], row["ids_crc32"]) in {(len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for (i, _), x in ids.items() if i == row["doc_id"]}
        start += row["n_tokens"]
    assert start == sum(len(ids[row]) for row in rows)


def test_empty_tables_give_no_rows(spark, folder, tmp_path):
    none = spark.createDataFrame([], SCHEMA + ", lang string, source string")
    first, second = (os.path.join(folder, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    token_files.write_tokens(none, first, str(tmp_path / "none"), end_id=2)
    assert token_files.token_places(spark, str(tmp_path / "none")).count() == 0
    assert token_links.token_links(none, first, second).count() == 0
    assert divergence.source_divergence(none).count() == 0


def plain_links(rows, folder):
    """Token links by a walk over both token lists of each text."""
    a_model, letters = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), byte_letters()
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    a_bytes = lambda i: bytes(letters[c] for c in a_model.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    counts, found = Counter(), []
    for doc_id, text in rows:
        a, b = (a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)) if text else ([], [])
        if not b"".join(map(a_bytes, a)) == b"".join(map(b_bytes, b)) == (f" {text}".encode() if text else b""):
            a, b = [], []
        links, groups, i, j, a_end, b_end, new = [], [], 0, 0, 0, 0, True
        while i < len(a):
            if new:
                group, a_end, b_end = ([a[i]], [b[j]]), a_end + len(a_bytes(a[i])), b_end + len(b_bytes(b[j]))
            links.append((a[i], b[j]))
            new = a_end == b_end
            if new:
                groups.append("|".join(",".join(map(str, x)) for x in group))
                i, j = i + 1, j + 1
            elif a_end < b_end:
                i += 1
                group[0].append(a[i])
                a_end += len(a_bytes(a[i]))
            else:
                j += 1
                group[1].append(b[j])
                b_end += len(b_bytes(b[j]))
        counts.update(links)
        found.append((doc_id, len(a), len(b), groups, links))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(doc_id, a, b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "") for doc_id, a, b, groups, links in found]


def test_token_links_equal_a_walk_over_each_text(spark, docs, rows, folder, monkeypatch):
    monkeypatch.setattr(token_links, "BLOCK_BYTES", 20_000)
    paths = (os.path.join(folder, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = token_links.token_links(docs, *paths).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()
    expected = plain_links(rows, folder)
    assert by_id(found) == by_id(expected)
    assert sum(row[1] == 0 for row in expected) >= 3 and sum(row[1] > 0 for row in expected) >= 8


def plain_divergence(rows, least, top):
    """Divergence by the formula, in Python's integers."""
    term, lower = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    held, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in ([x or "" for x in row] for row in rows):
        terms = [x.translate(lower) for x in term.findall(text)]
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
    share = lambda count, kept: {t: 1 + 10**9 * (count[t] + 1) // (sum(count[x] for x in kept) + len(kept)) for t in kept}
    gap = lambda p, q: (p - q) ** 2 // q
    for lang, documents in held.items():
        kept = [t for t, n in documents.items() if n >= least]
        sources = {s: counts[of, s] for of, s in counts if of == lang}
        p, q = {s: share(c, kept) for s, c in sources.items()}, share(sum(sources.values(), Counter()), kept)
        for s in sources:
            parts = {"pair": [(o, sum(gap(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s],
                     "term": [(t, gap(p[s][t], q[t])) for t in kept if sources[s][t] and p[s][t] > q[t]]}
            for part, found in parts.items():
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[: top if part == "term" else None]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return out


@pytest.mark.parametrize("entries", [20, 1_000_000])
def test_divergence_equals_the_formula(spark, entries, monkeypatch):
    monkeypatch.setattr(divergence, "MOST_ENTRIES", entries)
    dice = random.Random(8)
    words = [f"Wörd{'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(40)] + ["日本", "ÀB", "a_b", "x1y", "\x7f", "Z"]
    rows = [(dice.choice(["en", "de", None]), dice.choice(["s1", "s2", "s3", None]), " ".join(dice.choices(words, k=dice.randrange(30)))) for _ in range(150)]
    rows += [("xx", "alone", "just one one"), ("yy", "a", ""), ("yy", "b", None), ("en", "s1", "the " * 60_000)] + [("en", "s2", "the same text")] * 5
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, n int, item string").repartition(4)
    found = divergence.source_divergence(table, top=7).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, found)) == sorted(plain_divergence(rows, 3, 7))


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([0, 7, 10**15, 3 * 10**15]), np.array([10**15 + 9, 8, 3 * 10**15, 3 * 10**15 + 1])
    assert divergence.shares(counts, totals).tolist() == [1 + 10**9 * (int(c) + 1) // int(n) for c, n in zip(counts, totals, strict=True)]


def test_shared_objects_are_built_once_for_each_worker(spark, folder):
    vocabulary = Shared(spark, ByteVocabulary(os.path.join(folder, "byte_bpe_50k.json")))
    assert vocabulary.value is vocabulary.value
