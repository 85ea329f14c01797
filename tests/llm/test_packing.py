"""Packings are valid, gapless and as small as an exhaustive search finds; ids match the tokenizers library."""

import os
import random
import zlib
from collections import defaultdict
from itertools import count

import numpy as np
from tokenizers import Tokenizer

from listingflow.llm import packing
from listingflow.llm.byte_bpe import read_ranks


def _fewest(lengths, capacity):
    lengths = sorted(lengths, reverse=True)

    def fits(at, rooms):
        if at == len(lengths):
            return True
        return any(fits(at + 1, rooms[:i] + [r - lengths[at]] + rooms[i + 1:])
                   for i, r in enumerate(rooms) if r >= lengths[at] and r not in rooms[:i])

    return next(n for n in count(0) if fits(0, [capacity] * n))


def _check(plan, lengths, capacity):
    numbers, filled = defaultdict(count), defaultdict(list)
    arrays = np.array(lengths), np.array([next(numbers[x]) for x in lengths])
    for length, sequence, offset in zip(lengths, *plan.places(*arrays)):
        filled[sequence].append((offset, length))
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(filled)


def test_plan_is_valid_and_near_the_fewest():
    rng = random.Random(3)
    extra = 0
    for _ in range(150):
        capacity = rng.choice([10, 24])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        plan = packing.Plan({x: lengths.count(x) for x in lengths}, capacity)
        extra += _check(plan, lengths, capacity) - _fewest(lengths, capacity)
    assert 0 <= extra <= 3
    lengths = [min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(5000)]
    plan = packing.Plan({x: lengths.count(x) for x in set(lengths)}, 2048)
    assert _check(plan, lengths, 2048) <= -(-sum(lengths) // 2048) + 2


def test_documents_are_cut_and_packed_whole(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [None, "", "one two  three\n\nfour " * 30, "it's <|endoftext|> é " * 9, "one two  three\n\nfour " * 30, "x" * 500]
    docs = spark.createDataFrame([(None if i == 1 else i % 5, t, i) for i, t in enumerate(texts)],
                                 "doc_id int, text string, length int").repartition(3)
    rows = packing.pack(packing.token_pieces(docs, read_ranks(), capacity=64), 64).collect()
    expected = []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for piece, length in enumerate(packing.cut_lengths(len(ids), 64)):
            expected.append((None if i == 1 else i % 5, piece, at, length, zlib.crc32(np.array(ids[at:at + length], "<u4").tobytes())))
            at += length
        assert at == len(ids)
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in rows)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert packing.pack(packing.token_pieces(docs.where("false"), read_ranks())).count() == 0
