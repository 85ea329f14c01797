"""Ids of a merge-type (BPE) sentencepiece vocabulary with byte fallback, and back to text.

Encoding keeps an agenda of adjacent symbol pairs. The pair whose joined text
has the highest score is merged first, the leftmost among equal ones, until no
pair forms a piece. Letters that no piece covers are written as bytes.

No merge crosses the start of a word, nor joins letters that stand in no piece
together, directly or through others, such as a letter and a full stop. Texts
are cut there, and each different stretch meets the agenda once. For every
Arrow batch, what met it is compared with the sentencepiece library.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from array import array
from functools import lru_cache
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from listingflow.llm.batches import with_columns

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words of up to so many letters are remembered, and about so many of them.
WORD_LETTERS, WORDS = 64, 1 << 18
_NEVER = 1 << 30

codecs.register_error("mark_each_byte", lambda error: ("�", error.start + 1))


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """Contents of a model file in a tokenizer folder (default: TOKENIZER_DIR), sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def merging_letters(names: list[str]) -> list[set[str]]:
    """Letters by which ones pieces can join, directly or through others, the largest group first; space marks aside."""
    groups: dict[str, set[str]] = {}
    for name in names:
        joined = set(name) - {SPACE}
        if not all(joined <= groups.get(letter, set()) for letter in joined):
            joined.update(*(groups.get(letter, ()) for letter in tuple(joined)))
            groups.update(dict.fromkeys(joined, joined))
    return sorted({id(group): group for group in groups.values()}.values(), key=len, reverse=True)


class _Known(dict):
    """Ids by word. An unknown word meets the agenda and is noted for the check."""

    def __init__(self, coder: PieceCoder):
        super().__init__()
        self.coder = coder

    def __missing__(self, word: str) -> bytes:
        short = len(word) <= WORD_LETTERS
        ids = self.coder.merged_word(word) if short else self.coder.merged(word)
        self.coder.unchecked.append((word, ids))
        if short:
            self[word] = ids
        return ids


class PieceCoder:
    """Encodes and decodes by the pieces and scores of one model."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        numbers = range(self.library.get_piece_size())
        special = {i for i in numbers if self.library.is_control(i) or self.library.is_unknown(i)}
        in_bytes = [i for i in numbers if self.library.is_byte(i)]
        names = {i: self.library.id_to_piece(i) for i in numbers if i not in special}
        if len(in_bytes) != 256 or any(map(self.library.is_unused, numbers)):
            raise ValueError("the model must have a piece for each byte and no unused pieces")
        self.bytes = {int(names.pop(i)[3:5], 16): i for i in in_bytes}
        self.ids = {name: i for i, name in names.items()}
        scores = {i: -self.library.get_score(i) for i in names}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values())))}
        self.ranks = {name: ranks[scores[i]] for i, name in names.items()}
        self.surfaces = [b""] * len(numbers)
        for name, i in self.ids.items():
            self.surfaces[i] = name.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        if self.library.normalize(" a  b ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b{SPACE}":
            raise ValueError("the model must mark the start of a text and keep all white space")
        groups = merging_letters([name for name in self.ids if len(name) > 1])
        if any("\n" in group for group in groups) or any(SPACE in name.lstrip(SPACE) for name in self.ids):
            raise ValueError("no piece may hold a line break or the end of one word and the start of the next")
        classes = [re.escape("".join(sorted(group))) for group in groups]
        stretches = "|".join(f"[{letters}]+" for letters in classes)
        self.words = re.compile(f"{SPACE}*(?:{stretches})|{SPACE}+|[^{SPACE}{''.join(classes)}]+")
        self.known, self.unchecked = _Known(self), []

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        if not text:
            return b""
        marked = self.library.normalize(text)
        return b"".join(map(self.known.__getitem__, self.words.findall(marked)))

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of some texts, once the library agrees on all that was merged for them."""
        if len(self.known) > WORDS:
            self.known.clear()
        encoded = [self.encode(text) for text in texts]
        merged, self.unchecked = self.unchecked, []
        # The library starts a text with a mark. A line break merges with nothing, so its ids and the rest's are apart.
        expected = self.library.encode(["\n" + word.replace(SPACE, " ") for word, _ in merged], num_threads=1)
        for (word, ids), wanted in zip(merged, expected):
            if array("i", wanted[2:]).tobytes() != ids:
                raise ValueError(f"the library has other ids for {word!r}")
        return encoded

    def merged(self, letters: str) -> bytes:
        """Ids of a stretch of normalised text, merged pair by pair in the order of scores."""
        ranks, symbols = self.ranks, list(letters)
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(ranks[joined], left, left + 1, joined)
                  for left, joined in enumerate(map(add, symbols, symbols[1:])) if joined in ranks]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            # A pair is out of date once either side has been merged elsewhere.
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(joined):
                continue
            symbols[left], symbols[right] = joined, ""
            follower, leader = after[right], before[left]
            after[left] = follower
            if follower < size:
                before[follower] = left
                wider = joined + symbols[follower]
                if wider in ranks:
                    heapq.heappush(agenda, (ranks[wider], left, follower, wider))
            if leader >= 0:
                wider = symbols[leader] + joined
                if wider in ranks:
                    heapq.heappush(agenda, (ranks[wider], leader, left, wider))
        return self.numbers([symbol for symbol in symbols if symbol])

    def merged_word(self, letters: str) -> bytes:
        """The same for a few letters: the agenda is a list beside the symbols, searched for its best pair each time."""
        find, symbols = self.ranks.get, list(letters)
        agenda = [find(joined, _NEVER) for joined in map(add, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < _NEVER:
            at = agenda.index(best)
            symbols[at] += symbols.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = find(symbols[at] + symbols[at + 1], _NEVER)
            if at:
                agenda[at - 1] = find(symbols[at - 1] + symbols[at], _NEVER)
        return self.numbers(symbols)

    def numbers(self, symbols: list[str]) -> bytes:
        """The ids of symbols that are merged as far as they go."""
        try:
            return array("i", [self.ids[symbol] for symbol in symbols]).tobytes()
        except KeyError:
            spelled = ([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()] for s in symbols)
            return array("i", [i for some in spelled for i in some]).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts first; stray bytes become U+FFFD."""
        joined = b"".join(map(self.surfaces.__getitem__, ids))
        marked = ids and ids[0] != self.bytes[32] and joined.startswith(b" ")
        return joined[1 if marked else 0:].decode("utf-8", "mark_each_byte")


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with an array of the ids of each whole text, without begin and end ids.

    A null text counts as empty and gets an empty array. A column named like
    ``ids`` is replaced; all others, the text included, are kept, and so are
    repeated rows.
    """
    def make(part: pa.RecordBatch) -> list[pa.Array]:
        encoded = coder(model).encode_batch([t or "" for t in part.column(text).to_pylist()])
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(encoded), np.int32)))]

    return with_columns(docs, {ids: T.ArrayType(T.IntegerType())}, make)


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of the ids; a null array gives an empty text."""
    def make(part: pa.RecordBatch) -> list[pa.Array]:
        lists = part.column(ids)
        return [pa.array([coder(model).decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in lists], pa.string())]

    return with_columns(encoded, {into: T.StringType()}, make)


def piece_digests(spark, location: str) -> DataFrame:
    """Encode and decode every document: number of ids, digests of the ids and of the decoded text."""
    model = read_model()
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    back = decode(encode(docs, model).drop("text"), model)
    return back.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
