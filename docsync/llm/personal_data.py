"""Personal data in texts: generators propose spans, boosted trees choose among them.

Addresses, card and phone numbers that are valid by format are always reported. Looser
generators propose more spans, which may overlap: other long numbers, values assigned to a
name, and quoted or very long strings as credentials have them. Numbers written or announced
as phone or social security numbers and values assigned to a name such as "token" are always
reported as well. Gradient-boosted trees score what is left in doubt, by the format of the
span and by what stands before it. They are trained here, on all spans of the corpus that are
known, which also place the borders between values: the spans above are the examples to find;
dates, parts of words, and numbers that are too long or fail their format's test are the ones to
leave. The threshold is the lowest one with the wanted precision over all known spans of the
looser generators, each scored by trees that were trained on the other half of the spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import isqrt, log2

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.stages import stored

KINDS = ("email", "ip", "card", "phone", "secret", "number")
PRECISION = 0.99
STEPS = 1000  # of the scores, among which the threshold is found

# A match starts where its run of characters does, so no run is scanned more than once.
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NEXT_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9][0-9.]*+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"\(?[0-9](?:[ ().,/-]{0,2}[0-9]){6,}+")
# Phone and social security numbers as they are usually written.
USUAL = re.compile(r"(?<![0-9])(?<![0-9][.-])(?:(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
                   r"|(?!000|666|9)[0-9]{3}-[0-9]{2}-[0-9]{4})(?![.-]?[0-9])")
GROUP = re.compile(r"[0-9]++(?:[().-]{1,2}[0-9]++)*+")
DATE = re.compile(r"(?:19|20)[0-9]{2}[.-][0-9]{1,2}[.-][0-9]{1,2}|[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)[0-9]{2}")
DECIMAL = re.compile(r"[0-9]+\.[0-9]+")
ANNOUNCED = re.compile(r"\b(?:tel|phone|telephone|mobile|cell|fax|ssn|social security|telefon|téléphone|teléfono)\b[^0-9]{0,12}$")
ASSIGNED = re.compile(r"[=:][ \t]{0,3}([\"'])([^\s\"']{12,})\1")
SIGN = re.compile("[=:]")
VALUE = re.compile(r"([=:])[ \t]{0,3}([\"']?)([^\s\"'<>|]{6,})")
NAME = re.compile(r"(?:token|secret|password|passwd|pwd|api[_-]?key|(?<![a-z])key|(?<![a-z])auth)[\"']?[ \t]{0,3}$")
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}+")
DENSE = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16}")
NAMES = ("token", "secret", "password", "passwd", "pwd", "api_key", "apikey", "key", "auth")
CANDIDATES = "key long, kind int, start int, stop int, base boolean, label int, features array<double>"


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the spans that are personal data by format alone, in order."""
    found = []
    if "@" in text:
        at = 0
        while m := (at and NEXT_EMAIL.match(text, at)) or EMAIL.search(text, at):
            found.append((0, m.start(), m.end()))
            at = m.end()
    for run in DOTTED.finditer(text):
        if run[0].count(".") > 2:
            found += [(1, *m.span()) for m in IP.finditer(text, *run.span())
                      if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() > 12 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def features(text: str, start: int, stop: int) -> list[float]:
    """Format and context of a span, as numbers."""
    span, before = text[start:stop], text[max(0, start - 24):start].lower()
    n, digits = len(span), "".join(c for c in span if c in "0123456789")
    entropy = -sum(k / n * log2(k / n) for k in Counter(span).values())
    return [float(x) for x in (
        n, len(digits), len(digits) / n, sum(c.isalpha() for c in span) / n, sum(c.isupper() for c in span) / n,
        entropy, span.count("."), span.count("@"), sum(c in " -()/" for c in span), span[0] == "+",
        13 <= len(digits) <= 19 and passes_luhn(digits), any(w in before for w in NAMES),
        before.endswith(("\"", "'")), before[-1:].isalnum(), text[stop:stop + 1].isalnum())]


def single_numbers(text: str, start: int, stop: int) -> Iterator[tuple[int, int, bool]]:
    """(start, end, usual form) of the numbers with seven digits or more in a run of numbers."""
    at = start
    for m in [*USUAL.finditer(text, start, stop), None]:
        found: list[list[int]] = []  # start, end, digits
        for g in GROUP.finditer(text, at, m.start() if m else stop):
            n, last = sum(c.isdigit() for c in g[0]), found[-1] if found else None
            # Groups of a number stand a space apart; after nine digits the next number may begin.
            if last and not set(text[last[1]:g.start()]) & set(",/") and (last[2] < 9 or stop - start < 24):
                last[1:] = g.end(), last[2] + n
            else:
                found.append([*g.span(), n])
        yield from ((a, b, False) for a, b, n in found if n >= 7)
        if m:
            yield *m.span(), True
            at = m.end()


def number_label(text: str, start: int, stop: int, usual: bool) -> int | None:
    """1 for a number that is personal by its form or by what announces it, 0 for one that is not."""
    span = text[start:stop]
    if text[max(0, start - 1):start].isalnum() or text[stop:stop + 1].isalnum():
        return 0
    if usual or ANNOUNCED.search(text[max(0, start - 32):start].lower()):
        return 1
    other = DATE.fullmatch(span) or DECIMAL.fullmatch(span) or IP.fullmatch(span)
    return 0 if other or sum(c.isdigit() for c in span) > 15 else None


def candidates(text: str) -> Iterator[tuple]:
    """(kind, start, end, valid by format, label, features); the label is null where unknown."""
    valid = valid_spans(text)
    for kind, start, stop in valid:
        yield kind, start, stop, True, 1, features(text, start, stop)
    taken = {x for _, start, stop in valid for x in range(start, stop)}
    for m in NUMBER.finditer(text):
        for start, stop, usual in single_numbers(text, *m.span()):
            if taken.isdisjoint(range(start, stop)):
                yield 5, start, stop, False, number_label(text, start, stop, usual), features(text, start, stop)
    for m in ASSIGNED.finditer(text) if "\"" in text or "'" in text else ():
        named = any(w in text[max(0, m.start() - 24):m.start()].lower() for w in NAMES)
        yield 4, *m.span(2), False, 1 if named else None, features(text, *m.span(2))
    at = 0
    for sign in SIGN.finditer(text):
        named = sign.start() >= at and NAME.search(text[max(0, sign.start() - 24):sign.start()].lower())
        if named and (m := VALUE.match(text, sign.start())):
            at = m.end()
            start, stop = m.start(3), m.start(3) + len(m[3] if m[2] else m[3].rstrip(".,;:!?)]}"))
            # After a colon, a plain word may be prose.
            sure = m[1] == "=" or m[2] or not text[start:stop].isalpha()
            if stop > start:
                yield 4, start, stop, False, 1 if sure else None, features(text, start, stop)
    for m in LONG.finditer(text):
        yield 4, *m.span(), False, None if DENSE.search(m[0]) else 0, features(text, *m.span())


def chosen_candidates(found: DataFrame) -> DataFrame:
    """The candidates that are known to be personal or that the trained trees select, with a score."""
    known = found.filter("base or label = 1").select("key", "kind", "start", "stop", "base", F.lit(1.0).alias("score"))
    labelled = found.filter("label is not null").select(
        array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"), "base",
        F.pmod(F.xxhash64("key", "start", "kind"), F.lit(2)).alias("half"))
    halves = labelled.groupBy("half").agg(F.count_distinct("label").alias("labels"), F.count("*").alias("n")).collect()
    if [h.labels for h in halves] != [2, 2]:
        return known
    # Trees place the borders between values by as many rows as the square of their bins: by all of them here.
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=1, maxBins=max(32, isqrt(sum(h.n for h in halves)) + 1))
    step = F.floor(vector_to_array("probability")[1] * STEPS)
    scored = reduce(DataFrame.unionByName, [
        trees.fit(labelled.filter(F.col("half") != half)).transform(labelled.filter((F.col("half") == half) & ~F.col("base")))
        for half in (0, 1)])
    counts = scored.groupBy(step.alias("step")).agg(F.sum("label").alias("right"), F.count("*").alias("n")).toPandas()
    counts = counts.sort_values("step", ascending=False)
    precise = counts["right"].cumsum() / counts["n"].cumsum() >= PRECISION
    if not precise.any():
        return known
    more = trees.fit(labelled).transform(found.filter("label is null").withColumn("features", array_to_vector("features")))
    more = more.filter(step >= int(counts["step"][precise].min())).select(
        "key", "kind", "start", "stop", "base", vector_to_array("probability")[1].alias("score"))
    return known.unionByName(more)


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key, spans) of texts with personal data; ``key`` is xxhash64 of id and text.

    Spans are structs of kind, start, stop (in code points, end exclusive) and base, ordered
    by kind and start. Of other spans that overlap, the one with the highest score stays.
    """
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in CANDIDATES.split(", ")]
        types = [pa.int64(), *[pa.int32()] * 3, pa.bool_(), pa.int32(), pa.list_(pa.float64())]
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            rows = [(key, *c) for key, text in zip(batch.column("key").to_pylist(), texts, strict=True)
                    for c in candidates(text)]
            columns = zip(*rows, strict=True) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    rows = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    found = stored(rows.mapInArrow(propose, CANDIDATES), "candidates")
    spans = F.collect_set(F.struct("kind", "start", "stop", "base", "score"))
    return stored(chosen_candidates(found).groupBy("key").agg(spans.alias("all")).mapInArrow(
        settle, "key long, spans array<struct<kind:int, start:int, stop:int, base:boolean>>"), "personal-data")


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves all valid spans, and the best of each group of others that overlap."""
    for batch in batches:
        out = []
        for spans in batch.column("all").to_pylist():
            kept = [s for s in spans if s["base"]]
            last = None
            for s in sorted((s for s in spans if not s["base"]), key=lambda s: (s["start"], s["stop"], s["kind"])):
                if last and s["start"] < last["stop"]:
                    last = max(last, s, key=lambda x: (x["score"], -x["start"]))
                    kept[-1] = last
                else:
                    kept.append(last := s)
            out.append([{c: s[c] for c in ("kind", "start", "stop", "base")}
                        for s in sorted(kept, key=lambda s: (s["kind"], s["start"], s["stop"]))])
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("base", pa.bool_())]))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(out, kind)], names=["key", "spans"])


def list_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, the number of valid spans of each kind, base_sha256 (of those spans as
    kind:start:end joined by commas) and ``spans``, the same for all spans. A null text is
    empty and has none; repeated rows get equal results."""
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.xxhash64(id_col, text_col).alias("key"))
    rows = rows.join(personal_spans(docs, id_col, text_col), "key", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<kind:int, start:int, stop:int, base:boolean>>"))
    base = F.filter(spans, lambda s: s["base"])
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
    return rows.select(
        id_col, *[F.size(F.filter(base, _is_kind(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:4])],
        F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans"))


def _is_kind(i: int):
    return lambda s: s["kind"] == i


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in square brackets."""
    @F.pandas_udf("string")
    def masked(text, spans):
        return pd.Series([t if s is None else _masked(t, s) for t, s in zip(text, spans, strict=True)], dtype=object)

    found = personal_spans(docs, id_col, text_col).withColumnRenamed("spans", "__spans").withColumnRenamed("key", "__key")
    # Spans grow with the documents, so both sides move at any size.
    rows = docs.withColumn("__key", F.xxhash64(id_col, text_col)).join(found.hint("merge"), "__key", "left")
    clean = F.when(F.col("__spans").isNull(), F.col(text_col)).otherwise(masked(text_col, "__spans"))
    return rows.select(*[clean.alias(c) if c == text_col else F.col(c) for c in docs.columns])


def _masked(text: str, spans) -> str:
    out, at = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["stop"])):
        if s["start"] >= at:
            out += [text[at:s["start"]], f"[{KINDS[s['kind']]}]"]
        at = max(at, s["stop"])
    return "".join(out) + text[at:]
