"""Measures against a plain count, and verdicts that do not depend on the order of the rules."""

import itertools
import re
from collections import Counter

from listingflow.llm import quality_rules as quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the test.
GOOD = " ".join(f"word{i} of" for i in range(60))
TEXTS = [None, "", " \n\t\n", "a b c a b c a", "a a a a a", "x\n\n x\nx\n \t\nx|y <b> é", GOOD, GOOD, GOOD.replace(" ", "### "),
         "one two three\n" * 40, GOOD.replace(" of", "!!"), "12 34. " * 3 + " ".join(map(str, range(90))), "a b c d a b c  d a b c"]


def _measures(text):
    words = WORD.findall(text or "")
    grams = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_measures_match_a_plain_count(spark, data_dir_texts):
    texts = TEXTS + data_dir_texts
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r.doc_id: tuple(r[n] for n in names) for r in quality.measure(docs).collect()}
    assert got == {i: _measures(t) for i, t in enumerate(texts)}


def test_good_documents_stay_whatever_the_order(spark):
    docs = spark.createDataFrame([(None if i == 7 else i, t, i) for i, t in enumerate(TEXTS)], "doc_id int, text string, n_words int")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.n_words for r in kept.collect()) == [6, 7]
    rules = quality.rules()
    assert sorted(quality.ordered(docs, rules)) == sorted(rules)
    verdicts = {tuple(r[0] for r in docs.select(quality.rejected(rules, list(order))).collect())
                for order in itertools.islice(itertools.permutations(rules), 0, 24, 7)}
    assert len(verdicts) == 1
    assert quality.keep_good(docs.where("false")).count() == 0
