"""Removed bytes against a plain search over all strings, on texts full of overlapping repeats."""

import random
from collections import Counter

import numpy as np

from listingflow.llm import repeated_text as repeats


def _expected(texts):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[i] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def _texts():
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    pieces = [" ".join(word() for _ in range(rng.choice([4, 15, 22, 30, 80]))) for _ in range(40)]
    texts = [None, "", "short", "x" * 99, "y" * 100, "y" * 101, "ab" * 300, "ab" * 300]
    for _ in range(150):
        parts = rng.choices(pieces, k=rng.randint(1, 4))
        text = "".join(p[rng.randint(0, 20):len(p) - rng.randint(0, 20)] + (word() if rng.random() < 0.7 else "") for p in parts)
        texts.append(text)
    return texts + texts[8:20]


def test_removed_bytes_match_a_plain_search(spark, data_dir_texts, monkeypatch):
    monkeypatch.setattr(repeats, "_PART", 300)
    for texts in (dict(enumerate(_texts())), dict(enumerate(data_dir_texts))):
        docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string").repartition(5)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.cut_repeats(docs).collect()}
        expected = _expected(texts)
        wrong = [i for i in expected if got.get(i) != expected[i]]
        assert not wrong, (len(wrong), wrong[:5], got.get(wrong[0], "")[:3], expected[wrong[0]][:3])


def test_no_task_sorts_a_crowd_of_anchors(spark, monkeypatch):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    line = "made up for the test: this line stands in every text, "
    ends = [" ".join(word() for _ in range(9)) for _ in range(30)]
    texts = {i: rng.choice(ends)[rng.randint(0, 9):] + line + rng.choice(ends)[:rng.randint(20, 60)] + word() for i in range(400)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    compare = repeats._compared

    def bounded(most):
        def run(batches):
            def counted():
                sizes = Counter()
                for batch in batches:
                    sizes.update(batch.column("gram").to_pylist())
                    assert max(sizes.values(), default=0) <= most, "a crowd of anchors in one task"
                    yield batch
            yield from compare(counted())
        return run

    for most in (100, 5):  # anchors dealt out by their sides, and strings settled by an aggregate
        monkeypatch.setattr(repeats, "CROWD", most, raising=False)
        monkeypatch.setattr(repeats, "_compared", bounded(most))
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.cut_repeats(docs).collect()}
        assert got == _expected(texts)


def test_suffixes_are_sorted_within_groups():
    rng = np.random.default_rng(1)
    suffixes = rng.integers(0, 2, (400, 7)).astype(np.uint8)
    groups = np.sort(rng.choice([3, 5, 9, 11], 400)).astype(np.int64)
    powers = np.array([pow(repeats.BASE, i, 1 << 64) for i in range(7)], np.uint64)
    hashes = np.concatenate([np.zeros((400, 1), np.uint64), np.cumsum((suffixes.astype(np.uint64) + np.uint64(1)) * powers, 1)], 1)
    order = repeats.suffix_order(hashes, suffixes, groups)
    assert order.tolist() == sorted(range(400), key=lambda i: (groups[i], bytes(suffixes[i]), i))


def test_null_and_repeated_keys(spark):
    text = "made up for the test, long enough to be a repeat of itself " * 3
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    got = sorted((r.n_bytes > 0, r.n_removed == r.n_bytes) for r in repeats.cut_repeats(docs).collect())
    assert got == [(False, True), (True, False), (True, True), (True, True)]
    assert repeats.cut_repeats(docs.where("false")).count() == 0
