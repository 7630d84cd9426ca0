"""Token ids of whole texts, fast for byte-level tokenizers that encode runs of letters on their own and drop white space.

Such a tokenizer gives a word the same ids wherever it stands, so a Python worker
encodes a word once and looks it up from then on, also in its later tasks.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np

_MOST_WORDS = 1 << 20       # words remembered by a Python worker, some 200 bytes each; then it forgets rare ones
_MARK = "\x01"              # stands between words that are encoded together
_SPACE = "\u0120"           # how byte-level vocabularies write a space
_SYMBOLS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")


class WordTokenizer:
    """Encodes texts by the tokenizer in ``path``; one of another kind is an error."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True    # their names in a text are ordinary text
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._model, normalizer = self._tokenizer.model, self._tokenizer.normalizer
        self._normalized = normalizer.normalize_str if normalizer else str
        self._mark, = self._tokenizer.encode(_MARK, add_special_tokens=False).ids
        capitals, small = (self._tokenizer.encode(letters, add_special_tokens=False).ids for letters in (ascii_uppercase, ascii_lowercase))
        self._folded = bytes.lower if capitals == small else bytes      # fewer different words, if case makes no difference
        self._number: dict[bytes, int] = {}
        self._ids, self._ends = np.zeros(1 << 16, dtype=np.uint32), np.zeros(1 << 16, dtype=np.int64)
        self._met_again = np.zeros(1 << 16, dtype=bool)
        sample = f" Runs of letters, caf\u00e9{_SYMBOLS}\n and so on."
        if self.encode([sample])[0].tolist() != self._tokenizer.encode(sample, add_special_tokens=False).ids:
            raise ValueError(f"{path}: letters, symbols and white space share tokens")

    def _encoded_letters(self, words: list[str]) -> tuple[list[int], list[int]]:
        """The same as ``_encoded`` for normalized words of letters only, in half the time: nothing has to be split."""
        if not words:
            return [], []
        (written, _), = self._bytes.pre_tokenize_str(" ".join(words))
        ids = [[token.id for token in self._model.tokenize(word)] for word in written.split(_SPACE)]
        return list(chain.from_iterable(ids)), list(map(len, ids))

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has; together they take half the time that they take one by one."""
        ids = np.array(self._tokenizer.encode(f" {_MARK} ".join(words), add_special_tokens=False).ids, dtype=np.uint32)
        if len(words) == 1:
            return ids, np.array([len(ids)])
        marks = ids == self._mark
        if marks.sum() != len(words) - 1 or any(_MARK in w for w in words):
            found = [self._encoded([w]) for w in words]
            return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1, append=len(ids)) - 1

    def _learn(self, words: list[bytes]) -> None:
        """Add new words; one with punctuation behind it is put together from both, which are often known."""
        whole, ended = {}, {}
        for word in words:
            text = word.decode()
            stem = text.rstrip(_SYMBOLS)
            if len(stem) < len(text) and stem.isalpha():
                ended[word] = pair = stem.encode(), word[len(stem.encode()):]
                whole.update((part, part.decode()) for part in pair if part not in self._number)
            else:
                whole[word] = text
        letters = [word for word, text in whole.items() if text.isalpha()]
        normalized = zip(letters, self._normalized(" ".join(whole[word] for word in letters)).split(" "))
        letters = {word: text for word, text in normalized if text.isalpha()}      # a letter may become a letter and a mark
        self._append(list(letters), *self._encoded_letters(list(letters.values())))
        whole = {word: text for word, text in whole.items() if word not in letters}
        texts = list(whole.values())
        if texts:
            found = [self._encoded(texts[i:i + 64]) for i in range(0, len(texts), 64)]
            self._append(list(whole), np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]))
        if ended := {word: pair for word, pair in ended.items() if word not in self._number}:
            parts = np.array([self._number[part] for pair in ended.values() for part in pair])
            self._append(list(ended), self._ids_of(parts), (self._ends[parts + 1] - self._ends[parts]).reshape(-1, 2).sum(axis=1))

    def _append(self, words: list[bytes], ids, lengths) -> None:
        known, used = len(self._number), self._ends[len(self._number)]
        ends = used + np.cumsum(lengths, dtype=np.int64)
        while len(self._ends) <= known + len(words):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
            self._met_again = np.concatenate([self._met_again, np.zeros_like(self._met_again)])
        while len(self._ids) < used + len(ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ends[known + 1:known + 1 + len(words)] = ends
        self._ids[used:used + len(ids)] = ids
        self._number.update(zip(words, range(known, known + len(words))))

    def _forget(self) -> None:
        """Keep only words that more than one text had; none if these are many too."""
        words, often = list(self._number), np.flatnonzero(self._met_again)
        if len(often) > _MOST_WORDS // 2:
            often = often[:0]
        ids, lengths = self._ids_of(often), self._ends[often + 1] - self._ends[often]
        self._number = {}
        self._met_again[:] = False
        self._append([words[k] for k in often], ids, lengths)

    def _ids_of(self, numbers: np.ndarray) -> np.ndarray:
        starts, lengths = self._ends[numbers], self._ends[numbers + 1] - self._ends[numbers]
        before = np.cumsum(lengths) - lengths
        return self._ids[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for NULL."""
        split = [self._folded((text or "").encode()).split() for text in texts]
        words = list(chain.from_iterable(split))
        if len(self._number) > _MOST_WORDS:
            self._forget()
        numbers = np.fromiter(map(self._number.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        unknown = np.flatnonzero(numbers < 0)
        self._met_again[numbers[numbers >= 0]] = True
        if len(unknown):
            new = [words[k] for k in unknown.tolist()]
            self._learn(list(dict.fromkeys(new)))
            numbers[unknown] = np.fromiter(map(self._number.__getitem__, new), dtype=np.int64, count=len(new))
        ends = np.append(0, np.cumsum(self._ends[numbers + 1] - self._ends[numbers]))
        return np.split(self._ids_of(numbers), ends[np.cumsum([len(w) for w in split])[:-1]])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The Python worker's tokenizer, with the words it has met."""
    return WordTokenizer(path)
