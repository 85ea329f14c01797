"""Winnowing's guarantee on shared passages, window minima, and the order of neighbours."""

import random

from listingflow.llm import fingerprints as fp


def _marks(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, words string")
    return [r.m for r in fp.with_marks(docs, "text", "m").orderBy("id").collect()]


def test_each_window_keeps_its_rightmost_least_hash(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "a b c d e f"] + [" ".join(rng.choices("abc", k=n)) for n in (19, 20, 21, 70, 300)]
    for text, marks in zip(texts, _marks(spark, texts)):
        words = (text or "").split()
        if not words:
            assert marks == []
            continue
        grams = [tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))]
        kept = {0xFFFFFF - (m & 0xFFFFFF): m >> 24 for m in marks}
        by_gram = {grams[p]: h for p, h in kept.items()}
        assert len(set(by_gram)) == len(set(by_gram.values())) and marks == sorted(marks, key=lambda m: -(m & 0xFFFFFF))
        for at in range(max(len(grams) - 15, 1)):
            inside = [p for p in range(at, min(at + 16, len(grams))) if p in kept]
            assert inside
            least = min(inside, key=lambda p: (kept[p], -p))
            assert all(grams[p] != grams[least] for p in range(least + 1, min(at + 16, len(grams))))


def test_shared_passage_of_twenty_words_is_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = [word() for _ in range(20)]
    one, other = ([word() for _ in range(rng.randint(0, 60))] + passage + [word() for _ in range(40)] for _ in range(2))
    a, b = _marks(spark, [" ".join(one), " ".join(other)])
    assert {m >> 24 for m in a} & {m >> 24 for m in b}


def test_shared_passage_without_white_space_is_found_at_any_offset(spark):
    rng = random.Random(9)
    text = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))  # made up for the test
    passage = text(35)
    first, *others = _marks(spark, [text(40 + offset) + passage + text(50) for offset in range(17)])
    assert all({m >> 24 for m in first} & {m >> 24 for m in marks} for marks in others)


def test_next_row_follows_ascending_keys(spark, monkeypatch):
    monkeypatch.setattr(fp, "BLOCK_DOCUMENTS", 3)
    rng = random.Random(6)
    for keys in ([5], [None, 3, 9], [None, None, 1, 1, 7] + rng.sample(range(-10**12, 10**12), 60), []):
        rows = [(k, f"t{i}") for i, k in enumerate(keys)]
        docs = spark.createDataFrame(rows, "id long, t string").repartition(3)
        got = {r.t: r.next_t for r in fp.with_next(docs, "id", ["t"], ["t"]).collect()}
        order = [t for _, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]
        assert got == dict(zip(order, order[1:] + order[:1]))
