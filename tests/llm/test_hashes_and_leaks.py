"""Texts that simple hashes confuse, leaked passages and common words against a plain
comparison, and columns that are named like an operator's own.

All texts are made up for these tests.
"""

import os
import random
import re
from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docsync.llm import contamination, divergence, repeated_words, sharding, windows
from docsync.llm.pretokens import PieceCoder
from docsync.llm.textbatch import PowerSums, mixed


def regular_words(n=2048):
    """Two words in which each half repeats the other with its letters swapped: their sums of
    powers are equal modulo any power of two."""
    bits = [i.bit_count() % 2 for i in range(n)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_regular_words_get_the_library_s_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    words = regular_words()
    n, ids = PieceCoder(definition).encode(pa.array([*words, words[0] + " " + words[1]]))
    library = Tokenizer.from_str(definition)
    want = [library.encode(t, add_special_tokens=False).ids for t in (*words, words[0] + " " + words[1])]
    assert n.tolist() == list(map(len, want))
    assert ids.tolist() == sum(want, [])


def test_regular_words_are_not_repeats_of_each_other(spark):
    one, two = regular_words()
    same = " ".join(f"w{i}" for i in range(17))
    docs = spark.createDataFrame([(1, f"{same} {one} {same}"), (2, f"{same} {two} {same}")], "doc_id long, text string")
    assert [r.n_removed for r in repeated_words.remove_repeats(docs, 35).collect()] == [0, 0]


def test_equal_parts_have_equal_hashes_wherever_they_stand():
    rng, sums = np.random.default_rng(1), PowerSums()
    part = rng.integers(0, 256, 40).astype(np.uint8)
    data = np.concatenate([part, rng.integers(0, 256, 5000).astype(np.uint8), part])
    at = np.arange(len(data) - 39)
    hashes = sums.parts(sums.sums(mixed(data + np.uint64(1))), at, at + 40)
    assert hashes[0] == hashes[-1]
    assert len(np.unique(hashes)) == len(hashes) - 1


def leaks(docs, items, run=13, share=0.8):
    words = lambda t: [w for w in re.split(r"[\W_]+", (t or "").lower()) if w]
    for doc_id, text in docs:
        doc = words(text)
        for item_id, item in items:
            item = words(item)
            n = min(run, len(item))
            if n < 3 or item_id is None:
                continue
            best = max((sum(0 <= i + shift < len(doc) and doc[i + shift] == item[i] for i in range(a, a + n))
                        for shift in range(-len(item), len(doc)) for a in range(len(item) - n + 1)), default=0)
            if best >= ceil(share * n):
                yield doc_id, item_id, best


@pytest.mark.parametrize("blocks_of", [500_000, 40])
def test_leaks_equal_a_plain_comparison(spark, monkeypatch, blocks_of):
    monkeypatch.setattr(contamination, "SEEDS", blocks_of)
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([2, *range(3, 16), 20, 40])]
    docs = []
    for k in range(150):
        item = rng.choice(items)[1].split()
        start = rng.randrange(max(1, len(item) - 12))
        passage = item[start:start + rng.choice([13, 13, 20])]
        for _ in range(rng.randrange(4)):
            passage[rng.randrange(len(passage))] = word()
        around = [[word() for _ in range(rng.randrange(9))] for _ in range(2)]
        docs.append((k, ", ".join([*around[0], *passage, *around[1]]).upper()))
    docs += [(900, None), (901, ""), (docs[0][0], docs[0][1])]
    found = contamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([*items, (None, items[5][1]), (77, None)], "item_id long, text string"))
    got = sorted(tuple(r) for r in found.collect())
    assert got == sorted(set(leaks(docs, items)))
    assert len({item for _, item, _ in got}) > 12


def test_common_words_are_exact_in_a_large_vocabulary(spark):
    # More rare words than a sketch would track, and common ones that are close to each other.
    words = [f"rare{i}" for i in range(12_000)] + [f"w{k}" for k in range(20) for _ in range(40 + k)]
    random.Random(2).shuffle(words)
    docs = spark.createDataFrame([(" ".join(words[i::50]), None) for i in range(50)], "text string, lang string")
    row = divergence.common_words(docs).first()
    want = [n / len(words) for _, n in Counter(words).most_common(16)]
    assert row.ref_shares == pytest.approx([*want, 1 - sum(want)])


def test_columns_named_like_the_operators_own_are_replaced(spark):
    docs = spark.createDataFrame([(i, "one two " * i, "en", "x", 9, 9) for i in range(30)],
                                 "doc_id long, text string, lang string, quality string, shard int, Slot int")
    judged = divergence.judge(divergence.measure(docs, divergence.common_words(docs)))
    assert judged.select("quality.n_words").agg(F.max("n_words")).first()[0] == 58
    sharded = sharding.curve_shards(docs, 3, {"length": F.lit(1)})
    assert {r.shard for r in sharded.select("shard", "slot").collect()} == {0, 1, 2}


def test_a_large_bucket_is_searched_in_pieces(monkeypatch):
    """The memory that a bucket takes does not grow with it: its strings come in pieces, those with
    one minimiser together, and the pieces find what the whole finds."""
    strings = [f"made up {i % 700} text".encode() for i in range(1000)]
    lengths = np.array(list(map(len, strings)))
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    minimisers = np.arange(1000, dtype=np.uint64) % np.uint64(350)
    row = (zstandard.compress(b"".join(strings)), lengths.tobytes(), minimisers.tobytes(), *[np.arange(1000).tobytes()] * 3)
    sizes = []

    def find(data, offsets, weights):
        sizes.append(len(data))
        string = np.flatnonzero(weights > 1)
        return string, np.zeros_like(string), np.diff(offsets)[string]

    def found():
        return sorted(r for columns in windows.in_bucket([row], find) for r in zip(*[c.tolist() for c in columns], strict=True))

    whole, data = found(), np.frombuffer(b"".join(strings), np.uint8)
    hashes = windows.part_hashes(windows.HASH, data, offsets, offsets[:-1], offsets[1:])
    monkeypatch.setattr(windows, "PIECE", 500)
    sizes.clear()
    assert found() == whole and len(whole) == 600
    assert max(sizes) <= 600
    assert (windows.part_hashes(windows.HASH, data, offsets, offsets[:-1], offsets[1:]) == hashes).all()
