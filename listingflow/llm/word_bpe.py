"""Ids of a word-based BPE vocabulary (lower case, word ends marked, white space dropped).

The merges run in ``tiktoken``, which knows no word-end suffix: each word is
given a zero byte at its end, and the tokens that end words are listed with
that byte. Texts that hold a zero character themselves go through the
``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY_FILE = "word_bpe_49k.json"
PART_CHARS = 1 << 16
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
#: Endings that form a token of their own after an apostrophe.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> str:
    """Contents of a tokenizer file in a tokenizer folder (default: TOKENIZER_DIR), sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _classes() -> np.ndarray:
    found = np.full(0x110000, _OTHER, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        major = unicodedata.category(letter)[0]
        if major == "L" or major == "N":
            found[point] = _LETTER if major == "L" else _NUMBER
        elif letter.isspace() and not 0x1C <= point <= 0x1F:
            found[point] = _SPACE
    return found


class WordEncoder:
    def __init__(self, vocabulary: str):
        letters = _byte_letters()
        self.exact = Tokenizer.from_str(vocabulary)
        self.exact.encode_special_tokens = True
        ranks = {}
        for token, number in json.loads(vocabulary)["model"]["vocab"].items():
            if not token.startswith("<|"):
                word = token.removesuffix("</w>")
                ranks[bytes(map(letters.__getitem__, word)) + b"\0" * (word != token)] = number
        self.bpe = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
        self.classes = _classes()

    def __call__(self, text: str) -> array:
        """Ids of a whole text, encoded a part at a time."""
        if "\0" in text:
            return array("I", self.exact.encode(text, add_special_tokens=False).ids)
        ids, at = array("I"), 0
        while at < len(text):
            end = text.find(" ", at + PART_CHARS) if len(text) > at + PART_CHARS else -1
            end = len(text) if end < 0 else end
            ids += array("I", self.bpe.encode_ordinary(self._marked(text[at:end])))
            at = end
        return ids

    def _marked(self, text: str) -> str:
        """The words of a text, each followed by a zero character."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds = self.classes[points]
        changes = np.ones(len(kinds) + 1, bool)
        changes[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _NUMBER)
        after = 0  # an apostrophe inside a contraction or a run of symbols starts nothing
        for at in np.flatnonzero((points == 39) & changes[:-1]).tolist():
            ending = next((e for e in _ENDINGS if text.startswith(e, at + 1)), None)
            if ending and at >= after:
                after = at + 1 + len(ending)
                changes[at + 1], changes[after] = False, True
        visible = kinds != _SPACE
        ends = changes[1:] & visible
        # Each character and the zero that may follow it, of which only those that belong into the text are taken.
        pairs, taken = np.zeros((len(kinds), 2), "<u4"), np.empty((len(kinds), 2), bool)
        pairs[:, 0], taken[:, 0], taken[:, 1] = points, visible, ends
        return pairs[taken].tobytes().decode("utf-32-le")
