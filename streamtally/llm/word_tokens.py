"""Token ids of whole texts, looked up word by word."""

from __future__ import annotations

import hashlib
import json
import os
import string
import sys
import unicodedata
from functools import lru_cache

import numpy as np

from streamtally.llm.staging import known_words

# Words of two generations are remembered, this many in each.
CACHED_WORDS = 150_000
LONGEST_CACHED = 40
WORDS_PER_LINE = 200
# Python splits on the first four, the tokenizer does not; and it lowers a final sigma
# by the letters around it.  Special tokens count only as they are written.
UNLIKE_TOKENIZER = ("\x1c", "\x1d", "\x1e", "\x1f", "Σ", "<|")
SPACE, CLOSING, ALPHANUMERIC, OTHER = range(4)
# Odd numbers, so that powers of the first have inverses among 64-bit numbers.
RADIX, FACTOR = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9


@lru_cache(maxsize=1)
def _shared(source: str):
    """The tokenizer: one to a worker, for any number of jobs."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_str(source)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of every character; marks that may close a word are the ASCII ones."""
    points = map(chr, range(sys.maxunicode + 1))
    return np.array([SPACE if c.isspace() else CLOSING if c in string.punctuation
                     else ALPHANUMERIC if c.isalnum() else OTHER for c in points], np.int8)


@lru_cache(maxsize=2)
def _powers(radix: int, size: int) -> np.ndarray:
    powers = np.full(size, radix, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def cut_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and 64-bit hashes of the words in a text.

    Marks that close a word are a word of their own.  Words count as equal if their
    hashes are: of a million remembered words, a new one is taken for another with
    odds of about one in 10 to the 13th.
    """
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    kinds = _kinds()[points]
    filled = np.flatnonzero(np.diff((kinds != SPACE).view(np.int8)))
    starts, ends = filled[::2] + 1, filled[1::2] + 1
    places = np.arange(len(points))
    last = np.maximum.accumulate(np.where(kinds != CLOSING, places, 0))[ends - 1]
    cuts = last[(last >= starts) & (last < ends - 1) & (kinds[last] == ALPHANUMERIC)] + 1
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    values = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(FACTOR)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(RADIX)
    size = 1 << (len(points) - 1).bit_length()
    sums = np.cumsum(values * _powers(RADIX, size)[:len(points)])
    hashes = (sums[ends - 1] - sums[starts - 1]) * _powers(pow(RADIX, -1, 1 << 64), size)[starts]
    return starts - 1, ends - 1, hashes ^ (hashes >> np.uint64(32))


class WordTokenizer:
    """A tokenizer that drops white space and case, with its words' ids remembered.

    For such a tokenizer the ids of a text are the ids of its words, one after
    the other, so each distinct word is encoded once.  It travels to workers as
    the text of its JSON file, and no worker needs the file.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self._json = file.read()
        self._name = hashlib.sha256(self._json.encode()).hexdigest()
        model = json.loads(self._json)["model"]
        # The last token of a run of letters carries the model's suffix, and no other does.
        suffix, vocabulary = model.get("end_of_word_suffix"), model["vocab"]
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._started = None

    def __getstate__(self):
        return {**self.__dict__, "_started": None}

    def _encode(self, words: list[str]) -> list[bytes]:
        found = self._started.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words made of letters only: encoded line by line, then cut apart."""
        lines = [" ".join(words[i:i + WORDS_PER_LINE]) for i in range(0, len(words), WORDS_PER_LINE)]
        ids = np.frombuffer(b"".join(self._encode(lines)), "<u4")
        ends = 4 * (np.flatnonzero(self._ends[ids]) + 1)
        if len(ends) != len(words):
            return self._encode(words)
        flat = ids.tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, new: dict[int, str], known: dict[int, bytes]) -> None:
        """Add the ids of new words, given by hash."""
        letters = {key: word for key, word in new.items() if word.isalpha()}
        others = {key: word for key, word in new.items() if key not in letters}
        known.update(zip(letters, self._encode_letters(list(letters.values()))))
        known.update(zip(others, self._encode(list(others.values()))))

    def _look_up(self, lowered: list[str]) -> list[np.ndarray]:
        """Ids of lower-cased texts, each distinct word encoded once."""
        together = "\n".join(lowered)
        starts, ends, hashes = cut_words(together)
        distinct, first, word_of = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        generations = known_words(self._name)
        known, older = generations.get("known", {}), generations.get("older", {})
        missing = [i for i, key in enumerate(keys) if key not in known]
        if len(known) + len(missing) > CACHED_WORDS:
            known, older, missing = {}, known, range(len(keys))
        known.update((keys[i], older[keys[i]]) for i in missing if keys[i] in older)
        new = {keys[i]: together[starts[first[i]]:ends[first[i]]] for i in missing if keys[i] not in known}
        self._learn(new, known)
        found = list(map(known.__getitem__, keys))
        for key in [key for key, word in new.items() if len(word) > LONGEST_CACHED]:
            del known[key]
        generations.update(known=known, older=older)

        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        places = np.cumsum(sizes) - sizes
        of_word = sizes[word_of]
        before = np.cumsum(of_word) - of_word
        at = np.repeat(places[word_of] - before, of_word) + np.arange(of_word.sum())
        ids = np.frombuffer(b"".join(found), "<u4")[at]
        borders = np.cumsum([len(text) + 1 for text in lowered])[:-1]
        return np.split(ids, np.append(before, len(ids))[np.searchsorted(starts, borders)])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Little-endian unsigned 32-bit ids of each text, without special tokens."""
        if self._started is None:
            self._started = _shared(self._json)
        found: list = [None] * len(texts)
        usual: dict[int, str] = {}
        for i, text in enumerate(texts):
            lowered = text.lower()
            # The tokenizer composes letters and marks before it lowers and cuts.
            if (any(mark in text for mark in UNLIKE_TOKENIZER) or not unicodedata.is_normalized("NFC", text)
                    or not unicodedata.is_normalized("NFC", lowered)):
                found[i] = np.frombuffer(self._encode([text])[0], "<u4")
            else:
                usual[i] = lowered
        if usual:
            for i, ids in zip(usual, self._look_up(list(usual.values()))):
                found[i] = ids
        return found
