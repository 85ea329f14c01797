"""Runs of repeated words against a search over all starts and periods."""

import random

from listingflow.llm import word_runs


def _expected(words):
    size, runs = len(words), []
    for period in range(1, size // 4 + 1):
        start = 0
        while start + period < size:
            end = start + period
            while end < size and words[end] == words[end - period]:
                end += 1
            smaller = any(all(words[i] == words[i - q] for i in range(start + q, end)) for q in range(1, period))
            if end - start >= max(6, 4 * period) and not smaller:
                runs.append((start, end - start, period))
            start = end - period + 1
    return sorted(runs)


def _texts():
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a a a", "ü " * 40, "a b " * 4, "a b c " * 3 + "a b",
             "x " * 3000, "a b a b a b a b c " * 5]
    for letters in ("ab", "abc", "abcdef"):
        for _ in range(250):
            words = []
            while len(words) < rng.choice([8, 30, 90]):
                piece = rng.choices(letters, k=rng.randint(1, 7))
                words += (piece * rng.randint(1, 7))[:rng.randint(1, 40)]
            texts.append("\t".join(words))
    return texts


def test_runs_and_collapsed_texts(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = word_runs.find_runs(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = _expected(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(r) for r in row.runs] == runs, texts[row.doc_id]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report(spark):
    docs = spark.createDataFrame([(1, "z " + "a b " * 4 + "c " * 8, 0), (2, None, 0)], "doc_id long, text string, runs int")
    one, none = sorted(word_runs.run_report(docs).collect(), key=lambda r: r.doc_id)
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 1, 8, 2, 4000)
    assert one.runs_sha256 == "4c904dda78163462c6885e784c077fc9e76c4a29c18922c02165de55733d2b18"
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 == EMPTY
    assert word_runs.run_report(docs.where("false")).count() == 0


EMPTY = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
