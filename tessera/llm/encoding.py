"""Exact ids of a BPE tokenizer that drops white space, remembering the words it has encoded."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer, pre_tokenizers

WORD_BPE = "word_bpe_49k.json"
#: Pieces of text that a worker remembers, and as many words, each in two halves: when the newer half is full,
#: it becomes the older one, and what is still in use moves over again.
REMEMBERED = 400_000
#: Characters whose normal form and case don't depend on the version of Unicode.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")


def tokenizer_path(name: str = WORD_BPE, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Ids as little-endian unsigned 32-bit integers, by piece of text between white space.

    The tokenizer must turn white space into breaks between words and drop it, so that the
    ids of a text are those of its pieces, one after the other.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(self.tokenizer.to_str())
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps[0].get("behavior") != "Removed" or not steps[0].get("invert") or spec["post_processor"]:
            raise ValueError(f"{path} doesn't drop white space")
        self.words = regex.compile(steps[0]["pattern"]["Regex"])
        self.letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = re.compile("|".join(re.escape(token["content"]) for token in spec["added_tokens"]) or r"\Z.")
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.names))]
        self.model = self.tokenizer.model
        self.older: dict[bytes, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.known_older: dict[str, bytes] = {}

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        found = self.older.get(piece)
        if found is None:
            found = self._piece(piece.decode())
        self[piece] = found
        return found

    def _piece(self, text: str) -> bytes:
        if PLAIN.fullmatch(text) and not self.special.search(text):
            known = self.known
            return b"".join([known.get(word) or self._word(word) for word in self.words.findall(text.lower())])
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _pack(self, ids: list[int]) -> bytes:
        packed = self.packed
        return b"".join([packed[i] for i in ids])

    def _word(self, word: str) -> bytes:
        if len(self.known) >= REMEMBERED // 2:
            self.known_older = dict(self.known)
            self.known.clear()
        found = self.known_older.get(word)
        if found is None:
            spelled = word if word.isascii() else self.letters.pre_tokenize_str(word)[0][0]
            found = self._pack([token.id for token in self.model.tokenize(spelled)])
        self.known[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.names.__getitem__, numbers))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file and Python worker, kept from task to task."""
    return WordEncoder(path)
