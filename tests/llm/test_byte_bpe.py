"""Chunked byte-level BPE against encoding each text whole, and the exact way back to bytes."""

from listingflow.llm import byte_bpe

# Texts made up for the test: runs of white space, contractions, scripts without spaces, one long word.
TEXTS = ["", None, "a", "it's  we'll\n\n go\t\tnow " * 9, " " * 70, "x" * 90 + " end", "漢字かな、" * 30,
         "12 34,,, 'sabc <|endoftext|> é b  " * 6, "it's  we'll\n\n go\t\tnow " * 9, "\n\n \n" * 30 + "z"]


def test_chunks_give_the_ids_of_whole_texts_and_decode_back(spark):
    ranks = byte_bpe.read_ranks()
    rows = [(None if i == 3 else i % 5, t, "extra") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id int, text string, ids_source string")
    encoded = byte_bpe.encode(docs, ranks, chunk_chars=40, overlap_chars=15)
    got = byte_bpe.decode(encoded, ranks).collect()
    whole = byte_bpe.encoding(ranks)
    expected = [(r[0], whole.encode_ordinary(r[1] or ""), (r[1] or "").encode()) for r in [*rows, rows[3]]]
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.ids, bytes(r.decoded)) for r in got), key=key) == sorted(expected, key=key)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert byte_bpe.encode(docs, byte_bpe.read_ranks()).count() == 0
