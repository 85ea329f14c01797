"""Ids and texts against the sentencepiece library, on built texts and on whole tables."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from listingflow.llm import sentence_pieces as pieces

LETTERS = list("aab  ▁th eé\n\t\x00😀ﬁ<s>中文字　\U000e0001́")


@pytest.fixture(scope="module")
def model():
    return pieces.read_model()


def test_ids_and_texts_match_the_library(spark, model, data_dir_texts):
    rng, library = random.Random(5), SentencePieceProcessor(model_proto=model)
    built = ["".join(rng.choices(LETTERS, k=rng.randint(0, 40))) for _ in range(2000)]
    texts = [None, "", " ", "a" * 3000, "中文" * 500, "the cat " * 2000, *built, *built[:3], *data_dir_texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    found = pieces.decode(pieces.encode(docs, model), model).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.ids == library.encode(texts[row.n] or ""), texts[row.n]
        assert row.decoded == library.decode(row.ids)


def test_check_notices_other_ids(model):
    coder = pieces.PieceCoder(model)
    coder.ids["▁then"] = 300
    with pytest.raises(ValueError, match="other ids"):
        coder.encode_batch(["the then that"])


def test_decoding_any_ids(model):
    rng, coder = random.Random(6), pieces.coder(model)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000), 28705]) for _ in range(rng.randint(0, 8))]
        assert coder.decode(ids) == coder.library.decode(ids)


def test_long_and_short_stretches_merge_alike(model):
    rng, coder = random.Random(7), pieces.coder(model)
    for _ in range(3000):
        word = "".join(rng.choices("▁aeinrst", k=rng.randint(1, 30)))
        assert coder.merged(word) == coder.merged_word(word)


def test_letters_by_what_pieces_join():
    assert pieces.merging_letters(["ab", "bc", "▁d", "12", "▁▁", "xy", "yc"]) == [set("abcxy"), set("12"), set("d")]


def test_other_columns_stay(spark, model):
    docs = spark.createDataFrame([(1, "a b", "x", 7)], "key long, body string, text string, ids int")
    row = pieces.encode(docs, model, text="body").collect()[0]
    assert (row.key, row.body, row.text, len(row.ids)) == (1, "a b", "x", 2)
    assert pieces.encode(docs.where("false"), model).count() == 0
