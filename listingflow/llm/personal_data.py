"""Find and mask personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Exact formats are found by pattern. A character tagger (``char_tagger``) adds
spans in other notations: card numbers with a mistyped digit, phone numbers
without a country code, addresses without a top-level domain. It is trained
from labelled spans that are written, in varied notations, into text windows
of a bounded sample of the documents.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.llm import char_tagger

KINDS = ("email", "ip", "card", "phone")
TRIGGERS = "0123456789@"
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,exact:boolean>>"
#: Texts whose windows surround the labelled spans in training.
SAMPLE_TEXTS = 200
TRAINING_WINDOWS = 2400

_AT = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of a local part, an at sign and a dotted domain, found from the at signs in linear time."""
    free = 0
    for m in _AT.finditer(text):
        before = text[max(free, text.rfind("@", free, m.start()) + 1):m.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local:
            free = m.end()
            yield m.start() - local, free


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c not in " -"]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(c in TRIGGERS for c in match) <= 15


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the exact formats, in order."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    for kind, (pattern, passes) in enumerate(((_IP, _is_ip), (_CARD, _is_card), (_PHONE, _is_phone)), 1):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if passes(m.group())]
    return sorted(found)


def _example(rng: random.Random) -> tuple[str, int]:
    """One made-up value in a random notation and its tag (0: none), as training material."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    gap = rng.choice(" -.")
    personal = [
        lambda: (f"{word()}{rng.choice(['.', '_', '', '+'])}{word()}@{word()}{rng.choice(['', '.com', '.example.org'])}", 1),
        lambda: (f"{word()}.{digits(2)}@{word()}{digits(1)}.example.com", 1),
        lambda: (".".join(str(rng.randint(0, 255)) for _ in range(4)), 2),
        lambda: (digits(16), 3),
        lambda: (rng.choice(" -").join(digits(4) for _ in range(4)), 3),
        lambda: (f"+{rng.randint(1, 99)} ({digits(3)}) {digits(3)}-{digits(4)}", 4),
        lambda: (f"({digits(3)}) {digits(3)}-{digits(4)}", 4),
        lambda: (gap.join((digits(3), digits(3), digits(4))), 4),
    ]
    plain = [
        lambda: (f'{word()} = "{"".join(rng.choices("0123456789abcdef", k=40))}"', 0),
        lambda: (f"version {digits(1)}.{digits(1)}", 0),
        lambda: (f"{rng.randint(1, 999)},{digits(3)}.{digits(2)}", 0),
        lambda: (f"{rng.randint(1900, 2100)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}", 0),
        lambda: (digits(rng.randint(1, 6)), 0),
        lambda: (f"@{word()}", 0),
        lambda: (f"{digits(2)}:{digits(2)}", 0),
    ]
    return rng.choice(personal if rng.random() < 0.6 else plain)()


def labelled_windows(texts: list[str], count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Character codes and tags of training windows: values written between stretches of the texts."""
    rng = random.Random(seed)
    plain = [t for t in (re.sub(r"\S*[0-9@]\S*", "", t) for t in texts) if len(t) > char_tagger.WINDOW]
    plain = plain or ["made of words only, " * 12]
    codes = np.full((count, char_tagger.WINDOW), char_tagger.PAD)
    tags = np.zeros((count, char_tagger.WINDOW), np.int64)
    for row in range(count):
        text = rng.choice(plain)
        at, lead = rng.randrange(len(text) - char_tagger.WINDOW + 1), rng.randrange(char_tagger.WINDOW)
        value, tag = _example(rng)
        left, right = text[at:at + lead], text[at + lead:at + char_tagger.WINDOW]
        left += rng.choice([" ", " ", "\n", "", ": "]) if not left or tag != 1 else " "
        whole = (left + value + rng.choice([" ", " ", ". ", ", ", "!! "]) + right)[:char_tagger.WINDOW]
        codes[row, :len(whole)] = char_tagger.char_codes(whole)
        tags[row, len(left):len(left) + len(value)] = tag
    return codes, tags


def train_tagger(docs: DataFrame, text: str = "text", sample_texts: int = SAMPLE_TEXTS,
                 count: int = TRAINING_WINDOWS) -> char_tagger.Params:
    """Train on at most ``sample_texts`` texts, whatever the size of ``docs``."""
    short = docs.where(F.col(text).isNotNull()).select(F.substring(text, 1, 2000).alias("t")).limit(sample_texts)
    return char_tagger.train(*labelled_windows([r.t for r in short.collect()], count), kinds=len(KINDS) + 1)


def _plausible(value: str, kind: int) -> bool:
    digits = sum(c in TRIGGERS[:10] for c in value)
    return (value.count("@") == 1 and len(value) > 4 if kind == 0 else value.count(".") == 3 if kind == 1
            else 12 <= digits <= 19 if kind == 2 else 7 <= digits <= 15)


def all_spans(texts: list[str], params: char_tagger.Params) -> list[list[dict]]:
    """Exact spans of each text, and the tagger's where they touch no exact one."""
    out = []
    for text, tagged in zip(texts, char_tagger.spans(texts, params, TRIGGERS)):
        exact = exact_spans(text)
        found = [(a, kind, b, True) for a, kind, b in exact]
        taken = np.zeros(len(text) + 1, bool) if tagged else None
        for a, _, b in exact if tagged else ():
            taken[a:b] = True
        for a, b, tag in tagged:
            value = text[a:b]
            a, b = a + len(value) - len(value.lstrip()), b - len(value) + len(value.rstrip())
            if a < b and not taken[a:b].any() and _plausible(text[a:b], tag - 1):
                found.append((a, tag - 1, b, False))
        out.append([{"kind": KINDS[k], "start": a, "end": b, "exact": e} for a, k, b, e in sorted(found)])
    return out


def _with_spans(docs: DataFrame, params, text: str, name: str, kind: str, make: Callable) -> DataFrame:
    """``docs`` with column ``name`` made from the texts and their spans, a few texts at a time."""
    schema = docs.withColumn(name, F.lit(None).cast(kind)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(part.schema.get_field_index(text)).to_pylist()
                made = make(texts, all_spans([t or "" for t in texts], params))
                columns = {f: part.column(i) for i, f in enumerate(part.schema.names)}
                columns[name] = made
                yield pa.RecordBatch.from_arrays([columns[f] for f in schema.names], schema.names)

    return docs.mapInArrow(run, schema)


def find(docs: DataFrame, params: char_tagger.Params, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the spans of every whole text, in order; a null or empty text has none.

    Positions are code points, ends exclusive. ``exact`` tells spans in an
    exact format from those that the tagger added. Rows are independent, so
    repeated rows and null keys keep their places.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))
    return _with_spans(docs, params, text, spans, SPAN_TYPE, lambda _, found: pa.array(found, kind))


def mask(docs: DataFrame, params: char_tagger.Params, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; null texts stay null."""
    return _with_spans(docs, params, text, text, "string", lambda texts, found: pa.array(
        [t if t is None else _masked(t, spans) for t, spans in zip(texts, found)], pa.string()))


def _masked(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += [text[at:s["start"]], f"<{s['kind'].upper()}>"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark, location: str) -> DataFrame:
    """Personal data in every document: counts per exact kind, a digest of the exact spans, and all spans."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    found = find(docs, train_tagger(docs)).withColumn("_exact", F.filter("spans", lambda s: s["exact"]))
    counts = [_count("_exact", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("_exact")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
