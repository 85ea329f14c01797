"""Groups against comparing all pairs, on built copies at many similarities and on whole tables."""

import random
import time
from itertools import combinations

import numpy as np

from listingflow.llm import shingle_join as join


def _expected(texts):
    sets = {}
    for i, text in texts.items():
        words = [w.lower() for w in (text or "").encode().split()]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in texts}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    by_item = {}
    for i, items in sets.items():
        for x in items:
            by_item.setdefault(x, []).append(i)
    pairs = {p for ids in by_item.values() for p in combinations(ids, 2)}
    for a, b in pairs:
        both = len(sets[a] & sets[b])
        if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def _texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    passage = [word() for _ in range(40)]
    texts = [None, "", "\n ", "One two", "one TWO", "É é", "a b c d e", "a b c d e f", "x " * 500]
    for length in (6, 12, 30, 65, 130, 400, 1500):
        for family in range(4):
            base = [word() for _ in range(length)] + passage * (family % 2)
            for _ in range(12):  # the base itself may come late
                copy = list(base)
                for _ in range(rng.randint(0, 1 + length // 40)):
                    copy[rng.randrange(len(copy))] = word()
                texts.append(" ".join(copy))
            texts.append(" ".join(base).upper())
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_groups_match_all_pairs(spark, data_dir_texts):
    for texts in (_texts(), dict(enumerate(data_dir_texts))):
        docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, one string")
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in join.similar_groups(docs).collect()}
        assert got == _expected(texts)


def test_pairs_in_a_crowd_with_a_common_phrase(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    phrase, texts = [word() for _ in range(9)], []
    for _ in range(400):  # pairs that differ in the last word only
        own = [word(), word()]
        texts += [" ".join([*phrase, *own, word()]) for _ in range(2)]
    # All runs of words are common here: five slots of a form, each with one of three long entries.
    entries = [[" ".join(word() for _ in range(9)) for _ in range(3)] for _ in range(5)]
    texts += [" ".join(rng.choice(slot) for slot in entries) + " " + word() for _ in range(150)]
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in join.similar_groups(docs).collect()} == _expected(texts)


def test_copies_that_drifted_apart_are_not_compared_in_pairs(spark, monkeypatch):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    base, texts = [word() for _ in range(390)], []
    for copy in range(160):  # half of them differ too much from all others
        changed = list(base)
        for at in rng.sample(range(0, 385, 5), rng.randint(1, 5) if copy % 2 else rng.randint(13, 16)):
            changed[at] = word()
        texts.append(" ".join(changed))
        if copy % 20 == 0:  # a few of those have a similar one all the same
            texts.append(" ".join([*changed[:-1], word()]))
    compared, apart = [], join._apart
    monkeypatch.setattr(join, "_apart", lambda *given: compared.append(apart(*given)) or compared[-1])
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in join.similar_groups(docs).collect()} == _expected(texts)
    assert sum(pairs.count() for pairs in compared) <= len(texts)


def test_sketches_tell_strangers_apart_and_lose_no_similar_pair():
    rng, strangers = np.random.default_rng(1), 0
    for size in (1, 7, 8, 40, 100, 1000, 5000):
        for _ in range(60):
            items = np.unique(rng.integers(0, 1 << 63, 3 * size, np.uint64) * np.uint64(2))
            common = items[:size]
            extra = rng.integers(0, size // 3 + 1)  # at most a quarter of all
            cut = rng.integers(0, extra + 1)
            one, other = np.sort(items[:size + cut]), np.sort(np.concatenate([common, items[size + cut:size + extra]]))
            assert join.may_be_similar(join.sketch(one), len(one), join.sketch(other), len(other))
            stranger = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            strangers += size >= 40 and join.may_be_similar(join.sketch(np.sort(common)), size, join.sketch(stranger), len(stranger))
    assert strangers == 0


def test_shuffles_of_past_rounds_leave_the_disk(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = files()
    docs = spark.createDataFrame(list(_texts().items()), "doc_id long, text string")
    groups = join.similar_groups(docs)
    deadline = time.monotonic() + 20
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not files() - before
    assert groups.count() == docs.count()


def test_empty_table(spark):
    assert join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
