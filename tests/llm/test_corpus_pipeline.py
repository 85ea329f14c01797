"""Every stage on made-up documents with null, empty and repeated rows."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, words=90):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeilnorst", k=rng.randint(2, 9))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    shared = "ü" + _prose(99, 30)
    texts = {1: _prose(1), 2: _prose(1), 3: _prose(3) + " " + shared, 4: "� " + _prose(4) + " ļ" + shared[1:], 5: None, 6: "", 7: "word " * 80,
             8: _prose(8) + " Write to jo.doe@example.com."}
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts.items()] + [(None, None, None, None, None)], COLUMNS)


def _texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_stages(spark, documents):
    given = _texts(documents)
    good = corpus_pipeline.keep_good(spark, documents, "")
    assert set(_texts(good)) == {1, 2, 3, 4, 8}
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, documents, "")
    assert {1, 3, 4, 5, 6, 7, 8, None} == set(_texts(single))
    cut = corpus_pipeline.cut_repeated_passages(spark, documents, "")
    left = _texts(cut)
    assert 2 not in left and left[5] is None and left[6] == "" and left[1] == given[1]
    # The passage starts inside the letter before it, whose rest goes; the mark that was in the text stays.
    assert left[4].startswith("� ") and left[4].count("�") == 1 and "ļ" not in left[4] and len(left[4]) < len(given[4]) - 90
    masked = _texts(corpus_pipeline.mask_personal_data(spark, documents, ""))
    assert "jo.doe" not in masked[8] and masked[3] == given[3] and masked[5] is None
    for stage in (good, single, cut):
        assert stage.columns == documents.columns
    packed = corpus_pipeline.pack(spark, documents.where("doc_id is not null"), "")
    assert {r.doc_id for r in packed.collect()} == {1, 2, 3, 4, 5, 6, 7, 8}


def test_stages_on_an_empty_table(spark, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.where("false"), "").count() == 0
