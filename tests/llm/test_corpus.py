"""Corpus operators against brute-force versions, on small texts made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from docsync.llm import (contamination, divergence, id_files, packing, personal_data, repeated_bytes, repeated_words,
                         sharding, simhash, token_counts)
from docsync.session import fresh_work_dir
from pyspark.sql import functions as F

# The other columns have names that the operators use for columns of their own.
SCHEMA = "doc_id long, text string, lang string, key string, start int, n int, code string, spans string"


def made_up_rows():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = text(60)
    texts = [text(rng.randint(1, 300)) for _ in range(40)]
    texts += [f"{text(20)}\n{shared}  {text(30)}" for _ in range(5)]
    texts += [texts[3], texts[3], texts[4].replace(" ", "\t", 3) + " end", "a" * 700, "", None, " \n ", "ß€😀 " * 30]
    texts += [text(20_000), text(15) + " <|endoftext|> it's 90's\r\n\r\n  ok", shared]
    rows = [(i, t, "xx" if i % 2 else None, "k", 1, 2, "c", "s") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, text(50), None, None, None, None, None, None), (7, text(40), "xx", "k", 1, 2, "c", "s")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def texts():
    return [(r[0], r[1] or "") for r in made_up_rows()]


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def without_repeats(sequences, window):
    """Which symbols stay when every window that starts in two places goes."""
    seen = Counter(tuple(s[i:i + window]) for s in sequences for i in range(len(s) - window + 1))
    for s in sequences:
        keep = [True] * len(s)
        for i in range(len(s) - window + 1):
            if seen[tuple(s[i:i + window])] > 1:
                keep[i:i + window] = [False] * window
        yield keep


def test_repeated_byte_strings_go(docs, empty):
    raw = [t.encode() for _, t in texts()]
    want = []
    for (i, _), s, keep in zip(texts(), raw, without_repeats(raw, 200), strict=True):
        kept = bytes(c for c, k in zip(s, keep, strict=True) if k)
        spans = sum(not b and a for a, b in zip([True, *keep], keep, strict=False))
        want.append((i, len(s), len(s) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    assert in_order(repeated_bytes.remove_repeats(docs, 200).drop("kept").collect()) == in_order(want)
    assert repeated_bytes.remove_repeats(empty, 200).count() == 0


def test_suffix_indexes_find_equal_windows_across_batches():
    data = np.frombuffer(random.Random(1).randbytes(300) * 2 + b"xy" * 40, np.uint8) % 4
    index = repeated_bytes.SuffixIndexes(data, 12)
    n = len(data) - 11
    for k in range(0, n, 50):
        index.add(np.arange(k, min(k + 50, n)))
    seen = Counter(data[i:i + 12].tobytes() for i in range(n))
    assert index.repeated.tolist() == [seen[data[i:i + 12].tobytes()] > 1 for i in range(n)]


def test_repeated_word_windows_go(docs, empty):
    words = [t.encode().split() for _, t in texts()]
    want = []
    for (i, _), s, keep in zip(texts(), words, without_repeats(words, 35), strict=True):
        kept = [w for w, k in zip(s, keep, strict=True) if k]
        want.append((i, len(s), len(s) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
    assert in_order(repeated_words.remove_repeats(docs, 35).drop("kept_text").collect()) == in_order(want)
    assert repeated_words.remove_repeats(empty, 35).count() == 0


def test_quality_measures_and_verdict(spark, docs, empty):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    want = []
    for i, t in texts():
        w = word.findall(t)
        seen = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        again = {p for k in range(len(w) - 7) if seen[tuple(w[k:k + 8])] > 1 for p in range(k, k + 8)}
        lines = [x for x in t.split("\n") if word.search(x)]
        want.append((i, len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again),
                     len(w) < 20 or 100 * len(again) > 30 * len(w)))
    judge = lambda rows: divergence.judge(divergence.measure(rows, divergence.common_words(docs)))
    got = judge(docs).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed")])
    assert in_order(got.collect()) == in_order(want)
    noise = spark.createDataFrame([(-1, "#$% " * 40 + " ".join(f"W{i}&&" for i in range(99)), "xx")], "doc_id long, text string, lang string")
    among = judge(docs.select("doc_id", "text", "lang").unionByName(noise)).filter("doc_id = -1").first()["quality"]
    assert not among["base_failed"] and not among["kept"]
    assert judge(empty).count() == 0


def test_short_texts_are_judged_by_their_words(spark):
    rng = random.Random(5)
    common, rare = "the of and to in is it".split(), [f"{a}{b}{c}on" for a in "bcdfgklm" for b in "aeiou" for c in "bcdfgklm"]
    plain = lambda n: " ".join(rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n))
    rows = [(i, plain(rng.randint(25, 300)), "xx") for i in range(60)]
    rows += [(-1, " | ".join(rng.choice(rare) for _ in range(30)), "xx")]  # a made-up table row
    made_up = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    verdicts = divergence.judge(divergence.measure(made_up, divergence.common_words(made_up.filter("doc_id >= 0"))))
    assert [r.doc_id for r in verdicts.filter("not quality.kept").collect()] == [-1]


def test_pieces_fill_sequences_without_gaps(docs, empty, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    ids = defaultdict(list)
    for i, t in texts():
        ids[i].append([*library.encode(t, add_special_tokens=False).ids, 0])
    rows = packing.pack_documents(docs, tokenizer, 256).collect()
    assert sum(r.length for r in rows) == sum(len(x) for group in ids.values() for x in group)
    bins = defaultdict(list)
    for r in rows:
        assert r.ids_crc32 in [zlib.crc32(np.array(x[r.start:r.start + r.length], "<u4").tobytes()) for x in ids[r.doc_id]]
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(empty, tokenizer, 256).count() == 0


def test_sequences_hold_the_token_ids(docs, empty, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    ids = defaultdict(list)
    for i, t in texts():
        ids[i].append([*library.encode(t, add_special_tokens=False).ids, 0])
    rows = packing.sequences(packing.pack_documents(docs, tokenizer, 256)).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert sum(len(r.ids) for r in rows) == sum(len(x) for group in ids.values() for x in group)
    for r in rows:
        assert sum(p.length for p in r.pieces) == len(r.ids) <= 256
        for p in r.pieces:
            assert r.ids[p.offset:p.offset + p.length] in [x[p.start:p.start + p.length] for x in ids[p.doc_id]]
    assert packing.sequences(packing.pack_documents(empty, tokenizer, 256)).count() == 0


def test_large_pieces_are_matched_in_pairs():
    bins = packing.layout({60: 3, 40: 2, 35: 1, 10: 4, 100: 1}, 100)
    assert sum(n for n, _ in bins) == 5
    assert all(sum(3 * size > 100 and k for size, k in items) <= 2 for _, items in bins)


def test_token_counts_and_id_files_equal_the_library(spark, docs, empty, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    ids = [(i, t, library.encode(t, add_special_tokens=False).ids) for i, t in texts()]
    got = token_counts.count_tokens(docs, tokenizer, 100).collect()
    assert in_order(got) == in_order((i, len(t.encode()), len(x), len(x) > 100) for i, t, x in ids)
    assert token_counts.count_tokens(empty, tokenizer, 100).count() == 0
    path = fresh_work_dir(spark, "test-ids")
    id_files.write_ids(docs, path, tokenizer, end_id=2)
    rows = sorted(id_files.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert [r.doc_id for r in rows] == sorted((i for i, _, _ in ids), key=lambda i: (i is not None, i))
    assert in_order((r.doc_id, r.ids_crc32) for r in rows) == in_order(
        (i, zlib.crc32(np.array([*x, 2], "<u4").tobytes())) for i, _, x in ids)


def test_boundary_index_returns_every_end():
    ends = np.cumsum(np.random.default_rng(3).integers(1, 900, 1000))
    index = id_files.BoundaryIndex.of(ends)
    assert [index.select(i) for i in range(1000)] == ends.tolist() == index.all().tolist()
    assert len(index.lows) + len(index.highs) < 1000 * 12 / 8


def test_hilbert_neighbours_are_one_step_apart(spark):
    grid = spark.range(16).select(F.col("id").alias("x")).crossJoin(spark.range(16).select(F.col("id").alias("y")))
    curve = grid.select("x", "y", sharding.hilbert_index([F.col("x"), F.col("y")], 4).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in curve] == list(range(256))
    assert all(abs(a.x - b.x) + abs(a.y - b.y) == 1 for a, b in zip(curve, curve[1:], strict=False))


def test_shards_have_near_equal_sizes(docs, empty):
    rows = sharding.curve_shards(docs, 4, {"lang": F.pmod(F.xxhash64("lang"), F.lit(32)), "start": F.col("start")}).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == len(texts()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.curve_shards(empty, 4, {"start": F.col("start")}).count() == 0


def test_shards_are_written_whole_and_in_order(spark, docs):
    sharded = sharding.curve_shards(docs, 4, {"lang": F.pmod(F.xxhash64("lang"), F.lit(32)), "start": F.col("start")})
    path = fresh_work_dir(spark, "test-shards")
    sharding.write_shards(sharded, path)
    written = sharding.read_shards(spark, path, sharded.schema)
    assert in_order(written.select(*docs.columns).collect()) == in_order(made_up_rows())
    files = defaultdict(list)
    for r in written.select("shard", "slot", F.input_file_name().alias("file"), F.col("_metadata.row_index").alias("at")).collect():
        files[r.file].append((r["at"], r.slot))
        assert f"/shard={r.shard}/" in r.file
    assert all([s for _, s in sorted(rows)] == sorted(s for _, s in rows) for rows in files.values())


def test_personal_data_is_found_and_masked(spark, empty):
    # Made-up addresses and numbers.
    rows = [(1, "mail a.b@c.example.org_x@y.example or 10.0.0.255 and 1.2.3.999"), (2, "card 4111 1111 1111 1111 call +1 (555) 010-9999"),
            (3, None), (4, ""), (5, "€ 4111111111111112 x@y"), (1, "again 1.2.3.4")]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.spans) for r in personal_data.list_spans(made_up).collect()}
    assert got == {(1, "email:5:22,email:22:34,ip:38:48"), (2, "card:5:24,phone:30:47"), (3, ""), (4, ""), (5, ""), (1, "ip:6:13")}
    masked = {r.text for r in personal_data.redact(made_up).collect()}
    assert "card [card] call [phone]" in masked and None in masked
    assert personal_data.list_spans(empty).count() == 0


def test_unmarked_numbers_and_credentials_are_masked(spark):
    # Made-up numbers and credentials.
    phones = ", ".join(f"(017) 555-{n}" for n in range(7713, 7720))
    rows = [(1, "at (017) 555-7713 or so"), (2, "it is 219-09-9999."), (3, f"all: {phones}"), (4, "tel 0171 5550199 x"),
            (5, "login:password=hunter2x, then"), (6, f"token = '{'a1b2' * 80}'"), (7, "on 2024-01-02 paid 1234567.89 for 4111111111111112")]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    assert dict(map(tuple, personal_data.redact(made_up).collect())) == {
        1: "at [number] or so", 2: "it is [number].", 3: "all: " + ", ".join(["[number]"] * 7), 4: "tel [number] x",
        5: "login:password=[secret], then", 6: "token = '[secret]'", 7: rows[6][1]}


def test_spaced_seeds_tolerate_a_changed_word(spark, docs, empty):
    item = " ".join(f"word{i}" for i in range(30))
    rows = [(1, f"before it {item} after"), (2, item.replace("word12", "other").replace("word20", "other").upper()), (3, "word1 word2 word3"), (4, None)]
    texts_ = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, None), (12, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.contaminated(texts_, bench).collect()} == {(1, 10), (2, 10)}
    assert contamination.contaminated(docs, bench).count() == 0 == contamination.contaminated(empty, bench).count()
    assert contamination.contaminated(texts_, bench.limit(0)).count() == 0


def test_near_duplicate_groups(docs, empty):
    def bits(text):
        w = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(i, bits(t)) for i, t in texts()]
    group = list(range(len(rows)))
    for a, (_, x) in enumerate(rows):
        for b, (_, y) in enumerate(rows):
            if (x ^ y).bit_count() <= 4 and group[a] != group[b]:
                group = [group[a] if g == group[b] else g for g in group]
    low = {g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = [(i, f"{x:016x}", low[g]) for (i, x), g in zip(rows, group, strict=True)]
    assert in_order(simhash.near_duplicates(docs, 4, 4).collect()) == in_order(want)
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_documents_are_dropped_by_text_not_by_id(spark, tmp_path):
    rng = random.Random(3)
    a, b, c, d, item = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (1, c), (1, d), (2, c), (2, a), (3, None), (1, d)]
    made_up = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.near_duplicates(spark, made_up, "").collect()
    assert in_order(left) == in_order([(2, a), (None, b), (1, c), (1, d), (3, None)])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaked = spark.createDataFrame([(None, item), (1, f"so {item}")], "doc_id long, text string")
    left = corpus_pipeline.decontaminate(spark, made_up.unionByName(leaked), str(tmp_path)).collect()
    assert in_order(left) == in_order(rows)
