"""Source divergence, weighted samples and vector codes against brute-force versions.

All texts and vectors are made up for these tests.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from docsync.llm import source_divergence, vector_codes, weighted_samples

# The other columns have names that the operators use for columns of their own.
DOCS = "doc_id long, text string, lang string, source string, n int, run int, term string, value int"
VECTORS = "vec_id long, embedding array<double>, label int, id int, code string, vector int"


def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeABÄß", k=rng.randint(1, 5))) for _ in range(150)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "7", "\n"]) for _ in range(n))
    found = [text(rng.randint(1, 200)) for _ in range(60)]
    return [*found, found[3], found[3], "", None, " 12 ", "x" * 3_000, text(6_000), "€😀 " * 30]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(2 * i, t, [None, "xx", "yy"][i % 3], ["s", "t", "ü", None][i % 4], 1, 2, "t", 3) for i, t in enumerate(texts())]
    rows += [(901, None, "zz", "a", 1, 2, "t", 3), (903, "one", "zz", "b", 1, 2, "t", 3)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def audited(rows, least_docs, most_terms):
    often, among, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        sources[lang].add(source)
        often[lang, source].update(terms)
        among[lang].update(set(terms))
    for lang, found in sources.items():
        kept = [t for t, n in among[lang].items() if n >= least_docs]

        def shares(counts, kept=kept):
            size = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // size for t in kept}

        p = {s: shares(often[lang, s]) for s in found}
        q = shares(sum((often[lang, s] for s in found), Counter()))
        for s in found:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in found - {s}]
            above = [(p[s][t] - q[t], t) for t in kept if often[lang, s][t] and p[s][t] > q[t]]
            for part, values, most in (("pair", pairs, None), ("term", above, most_terms)):
                ranked = sorted(values, key=lambda x: (-x[0], x[1].encode()))[:most]
                yield from ((lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked))


def test_source_audit_equals_counting_each_term(docs):
    found = source_divergence.audit_sources(docs, least_docs=4, most_terms=7)
    assert {tuple(r) for r in found.collect()} == set(audited(docs.collect(), 4, 7))


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "AT_ONCE", 7)
    text = "Abc  de,fghijklmnopqrstuvw x " * 3 + "ÄÖ"
    assert [t.decode() for part in source_divergence.terms(text.encode()) for t in part] == [
        *["abc", "de", "fghijklmnopqrstuvw", "x"] * 3, "ÄÖ"]


def test_source_audit_of_no_documents(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], DOCS)).count() == 0


def similarity(a, b):
    a, b = Counter(re.findall(r"[^\x20\x09-\x0D]+", a)), Counter(re.findall(r"[^\x20\x09-\x0D]+", b))
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def test_fingerprints_agree_as_often_as_texts_are_alike(docs):
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    found = {r.doc_id: r for r in weighted_samples.fingerprint(docs).collect()}
    assert len(found) == len(rows)
    off, prints = [], defaultdict(set)
    for row, after in zip(rows, [*rows[1:], rows[0]], strict=True):
        text, other, got = row.text or "", after.text or "", found[row.doc_id]
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + other[:quarter]
        assert (got.n_chars, got.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        off += [got.near_edited - similarity(text, edited), got.near_next - similarity(text, other)]
        prints[text].add(got.fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    assert abs(sum(off) / len(off)) < 0.02  # 128 estimates and more, each with a deviation of 0.06 at most
    assert max(map(abs, off)) < 0.3


def test_weights_count_each_word_in_both_texts(spark):
    row = spark.createDataFrame([("b a b  c", "b d a\ta")], "x string, y string")
    counts = row.select(weighted_samples.weights(row["x"], row["y"]).alias("w")).first().w
    assert sorted((w.n, w.n_other) for w in counts) == [(0, 1), (1, 0), (1, 2), (2, 1)]


def test_fingerprints_of_odd_rows(spark):
    # Null and repeated ids, one row alone, and none.
    rows = [(None, "a b", *[None] * 6), (None, "c", *[None] * 6), (5, "a b", *[None] * 6), (5, "a b", *[None] * 6)]
    found = weighted_samples.fingerprint(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(str(r.doc_id) for r in found) == ["5", "5", "None", "None"]
    assert len({r.fingerprint for r in found}) == 2
    alone = weighted_samples.fingerprint(spark.createDataFrame(rows[2:3], DOCS)).first()
    assert (alone.near_next, alone.n_chars) == (1.0, 3)
    assert weighted_samples.fingerprint(spark.createDataFrame([], DOCS)).count() == 0


def compressed(rows, parts, entries, rounds):
    kept = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    width = -(-max(len(r.embedding) for r in kept) // parts)
    whole = lambda r: [math.floor(4096 * x) for x in r.embedding] + [0] * (width * parts - len(r.embedding))
    cut = lambda r: [whole(r)[i * width:(i + 1) * width] for i in range(parts)]
    ids = sorted({r.vec_id for r in kept if r.vec_id is not None})[:entries]
    first = [cut(min((r for r in kept if r.vec_id == i), key=lambda r: r.embedding)) for i in ids]
    books = [[f[p] for f in first] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = defaultdict(list)
            for r in kept:
                own[nearest(cut(r)[p], book)[1]].append(cut(r)[p])
            for i, found in own.items():
                book[i] = [sum(c) // len(found) for c in zip(*found, strict=True)]
    coded, errors = [], Counter()
    for r in kept:
        found = [nearest(x, book) for x, book in zip(cut(r), books, strict=True)]
        coded.append((r, "".join(f"{i:02x}" for _, i in found), sum(e for e, _ in found)))
        errors[r.label] += coded[-1][2]
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return sorted(((r.vec_id, code, e, errors[r.label], digest) for r, code, e in coded), key=str)


def vectors(scale, width=12, n=150):
    rng = random.Random(5)
    rows = [(i * 3 % 101, [scale * rng.gauss(i % 5, 0.3) for _ in range(width)], i % 4 or None, 1, "c", 2) for i in range(n)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf"), *[0.0] * (width - 1)], [0.5], [], [0.0] * width]
    return [*rows, rows[7], *[(200 + i, v, 1, 1, "c", 2) for i, v in enumerate(odd)], (None, [0.1] * width, None, 1, "c", 2)]


@pytest.mark.parametrize(("scale", "width"), [(0.2, 12), (30_000.0, 8), (0.2, 10)])
def test_vector_codes_equal_a_plain_search(spark, scale, width):
    table = spark.createDataFrame(vectors(scale, width), VECTORS).repartition(3).cache()
    found = vector_codes.compress(table, parts=4, entries=6, rounds=3)
    assert sorted(map(tuple, found.collect()), key=str) == compressed(table.collect(), 4, 6, 3)


def test_vector_codes_of_few_huge_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1e300, 1.0], None, 1, "c", 2), (2, [-1e300, 1.0], None, 1, "c", 2)], VECTORS)
    assert [r.error for r in vector_codes.compress(few, parts=2, entries=1).collect()] == [None, None]
    assert [r.error for r in vector_codes.compress(few, parts=2).collect()] == [0, 0]
    assert vector_codes.compress(few.limit(0)).count() == 0
