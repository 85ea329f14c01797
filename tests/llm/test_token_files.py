"""Word ids against the tokenizers library, code lengths against plain Huffman, and the exact way through files."""

import heapq
import random

import numpy as np
from tokenizers import Tokenizer

from listingflow.llm import token_files
from listingflow.llm.word_bpe import read_vocabulary, word_encoder

# Made up for the test: contractions, symbol runs, capitals without a simple lower case, a zero character.
TEXTS = ["", None, "It's we'll ''s 'sa's x're!'t 'd 12 3a <|endoftext|>", "ΑΣ İstanbul é é ǅ ½ ² 漢字 \x1c\x85 a​b",
         "zero \0 inside", "word " * 3000, "İ" * 40, "\n\t ", "don't!!!'re 'rest 'llama"]


def test_word_ids_match_the_tokenizers_library(spark, data_dir_texts):
    exact = Tokenizer.from_str(read_vocabulary())
    exact.encode_special_tokens = True
    encode = word_encoder(read_vocabulary())
    for text in [t or "" for t in TEXTS] + data_dir_texts:
        assert encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids, text[:80]


def _huffman_cost(counts):
    heap, cost = [c for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_lengths_are_optimal_and_limited():
    rng = random.Random(2)
    for _ in range(40):
        counts = np.array([rng.choice([0, 1, 3, 9, 40]) for _ in range(rng.randint(2, 60))])
        lengths = token_files.code_lengths(counts)
        if (counts > 0).sum() > 1:
            assert (counts * lengths).sum() == _huffman_cost(counts.tolist())
    steep = token_files.code_lengths(2 ** np.arange(40))
    assert steep.max() == 16 and sum(2.0 ** -x for x in steep.tolist()) <= 1


def test_files_give_back_every_document_in_order(spark, tmp_path):
    rows = [(None if i == 4 else i // 2, t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids int").repartition(4)
    encoded = token_files.encode_texts(docs, read_vocabulary())
    token_files.write(encoded, str(tmp_path / "t"))
    got = token_files.read(spark, str(tmp_path / "t")).collect()
    ids = lambda r: np.frombuffer(r.ids, "<u4").tolist()
    expected = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u2").tolist()) for r in encoded.collect())
    assert sorted((str(r.doc_id), ids(r)) for r in got) == expected
    at = 0
    for row in sorted(got, key=lambda r: r.start):
        assert row.start == at
        at += len(ids(row))
    order = [-1 if r.doc_id is None else r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert order == sorted(order)
    token_files.write(encoded.where("false"), str(tmp_path / "none"))
    assert token_files.read(spark, str(tmp_path / "none")).count() == 0
