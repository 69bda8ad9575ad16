"""Tokenizing whole texts in tasks, with the ids of repeated words kept between texts."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID = np.dtype("<u4")
# A worker keeps the first words it meets, frequent ones early among them; this bounds it at about 250 MB.
MAX_WORDS = 1_000_000
_RUN = re.compile(r"\s\s")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class WordTokenizer:
    """Encodes texts as the tokenizer does, but each distinct word only once.

    Both split patterns in use start a new unit at a single space between two
    other characters, so a text's ids are those of its first word followed by
    those of each ``" " + word``.  So does a single line feed, which stays at the
    head of its word.  Runs of white space stay inside one unit.
    """

    def __init__(self, path: str):
        # Tasks run side by side already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.heads = None
        if self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel):
            # Only the first token of a word has its blank or line feed, so offsets are not needed.
            vocabulary = self.tokenizer.get_vocab()
            self.heads = np.zeros(max(vocabulary.values()) + 1, bool)
            self.heads[[number for token, number in vocabulary.items() if token[0] in "ĠĊ"]] = True
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = {token.content[:2] for token in added}
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID).tobytes()

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        found, plain, units = {}, [], []
        for word in words:
            spaced = word if word[:1] == "\n" else " " + word
            # Runs of white space inside a word hold further blanks.
            if spaced[-1].isspace() or " " in word or "\n" in word[1:]:
                found[word] = self._ids(spaced)
            else:
                plain.append(word)
                units.append(spaced)
        if not plain:
            return found
        if self.heads is not None:
            encoding, = self.tokenizer.encode_batch_fast(["".join(units)], add_special_tokens=False)
            ids = np.array(encoding.ids, ID)
            firsts = np.flatnonzero(self.heads[ids])
        else:
            encoding = self.tokenizer.encode("".join(units), add_special_tokens=False)
            ids = np.array(encoding.ids, ID)
            at = np.array([start for start, _ in encoding.offsets], np.int64)
            firsts = np.searchsorted(at, np.cumsum([0] + [len(unit) for unit in units[:-1]]))
        data, cuts = ids.tobytes(), (np.append(firsts, len(ids)) * ID.itemsize).tolist()
        found.update({word: data[start:end] for word, start, end in zip(plain, cuts, cuts[1:])})
        return found

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if any(mark in text for mark in self.special):
            return self._ids(text)
        if _RUN.search(text):
            first, *rest = _BETWEEN_WORDS.split(text)
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
        ids = list(map(self.words.get, rest))
        if None in ids:
            fresh = [place for place, known in enumerate(ids) if known is None]
            found = self._encode_words({rest[place] for place in fresh})
            for place in fresh:
                ids[place] = found[rest[place]]
            if len(self.words) < MAX_WORDS:
                self.words.update(found)
        return (self._ids(first) if first else b"") + b"".join(ids)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each file and worker process."""
    return WordTokenizer(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
