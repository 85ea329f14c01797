"""Exact formats against plain patterns, the tagger on held-out examples, and masking."""

import re
import tracemalloc

import numpy as np

from listingflow.llm import char_tagger, personal_data as pd_

# Made up for the test: no value belongs to anybody.
TEXTS = ["", None, "mail a.b+c@x-y.example.com, x@y.z@q.r @b.c@d.e a@b a@b..c", "1.2.3.4.5.6.7.8 300.1.1.1 1.2.3 0001.2.3.004",
         "4111 1111 1111 1111 then 4111111111111112 and 1-2-3", "+1 (407) 555-7710. +12 3 +1 2345678901234567", "é" * 9 + " a@b.cd " + "7" * 9000]


def _plain(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m.group().split("."))]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if pd_._is_card(m.group())]
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 10 <= len(re.sub(r"\D", "", m.group())) <= 15]
    return sorted(out)


def test_exact_spans_match_the_plain_patterns():
    for text in TEXTS:
        assert pd_.exact_spans(text or "") == _plain(text or "")
    assert pd_._is_card("4111111111111111") and not pd_._is_card("4111111111111112")


def test_tagger_learns_and_spans_survive_any_window_position(spark):
    plain = ["the quick words of an ordinary sentence go on and on without numbers, " * 4]
    params = char_tagger.train(*pd_.labelled_windows(plain, 1600), kinds=5)
    codes, tags = pd_.labelled_windows(plain, 300, seed=99)
    assert np.mean(char_tagger.decode(params, codes) == tags) > 0.97
    hits = 0
    for lead in range(0, 200, 8):
        text = ("words go on " * 20)[:lead] + " 4795522935961213 " + "words go on " * 9
        hits += [(s["kind"], s["start"], s["end"]) for s in pd_.all_spans([text], params)[0]] == [("card", lead + 1, lead + 17)]
    assert hits >= 22
    rows = [(i, t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, kind int")
    found = {r.doc_id: [(s.start, pd_.KINDS.index(s.kind), s.end) for s in r.spans if s.exact]
             for r in pd_.find(docs, params).collect()}
    assert found == {i: _plain(t or "") for i, t in enumerate(TEXTS)}
    phones = pd_.find(docs, params).select("doc_id", pd_._count("spans", "phone").alias("n"), "spans")
    assert {r.doc_id: r.n for r in phones.collect()} == {r.doc_id: sum(s.kind == "phone" for s in r.spans) for r in phones.collect()}
    masked = {r.doc_id: r.text for r in pd_.mask(docs, params).collect()}
    assert masked[1] is None and masked[0] == "" and "407" not in masked[5] and "<PHONE>" in masked[5]
    assert pd_.find(docs.where("false"), params).count() == 0


def test_memory_stays_near_the_size_of_long_texts(monkeypatch):
    monkeypatch.setattr(char_tagger, "decode", lambda params, codes: np.zeros(codes.shape, np.int8))
    texts = ["room 12 " * 25_000] * 20
    tracemalloc.start()
    char_tagger.spans(texts, {}, pd_.TRIGGERS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * sum(map(len, texts))
