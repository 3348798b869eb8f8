"""Token ids of many texts at once, with a memory of words already seen."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

#: Words are encoded in slices: the tokenizer's results take a kilobyte each until their ids are taken out.
SLICE = 4000
#: Words that the usual steps before the model only lower-case and part from their punctuation.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
#: Where texts may be cut for a tokenizer that keeps white space, and what a simple split would get wrong.
INNER_SPACE, BLANKS, MARK = re.compile(r"(?<=\S)(?=[ \n])"), re.compile(r"\s[ \n]"), "\x1f"
#: Byte-level models write each byte as a character: printable ones as in Latin-1, the others from 256 on.
BYTES = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
SPACE, LINE_END = chr(BYTES[32]), chr(BYTES[10])


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space.

    A text's ids are then those of its words in order, so each
    distinct word is encoded once and looked up afterwards.  When more than ``max_words``
    words are held, some 200 bytes each, only the most frequent two thirds stay.
    Plain words go straight to the tokenizer's model, which takes a third of the time,
    if a trial shows that this tokenizer treats them as expected.
    """

    trial = ("Stone,", "a.", "UNDERSTANDINGLY", "Überstraße.", "garçon")
    plain_word = PLAIN

    def __init__(self, path: str, max_words: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        trial = list(self.trial)
        self.plain = True
        self.plain = [self._encode([word]) for word in trial] == [self._encode_fully([word]) for word in trial]
        self.codes = _Codes()
        self.ids = np.empty(0, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _keep_frequent(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: self.max_words * 2 // 3])
        words = list(self.codes)
        self.codes = _Codes((words[code], n) for n, code in enumerate(kept.tolist()))
        lengths = np.diff(self.starts)[kept]
        starts = np.concatenate([[0], np.cumsum(lengths)])
        self.ids = self.ids[np.arange(starts[-1]) + np.repeat(self.starts[kept] - starts[:-1], lengths)]
        self.starts, self.uses = starts, self.uses[kept]

    def _encode_fully(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _encode(self, words: list[str]) -> list[list[int]]:
        plain = [self.plain_word.fullmatch(word) if self.plain else None for word in words]
        others = iter(self._encode_fully([word for word, match in zip(words, plain, strict=True) if not match]))
        model = self.tokenizer.model
        return [[token.id for part in match.groups() if part for token in model.tokenize(self.spell(part))]
                if match else next(others) for match in plain]

    def spell(self, part: str) -> str:
        """A part of a plain word as the tokenizer's model reads it."""
        part = part.lower()
        return part if part.isascii() else part.encode().decode("latin-1").translate(BYTES)

    def cut(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of all texts in one list, and how many each text has."""
        texts = [text.replace("\n", " ") for text in texts]
        return " ".join(texts).split(" "), np.array([text.count(" ") + 1 for text in texts], np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, lengths = [self.ids], [self.starts]
        for at in range(0, len(words), SLICE):
            encoded = self._encode(words[at : at + SLICE])
            ids.append(np.fromiter(chain.from_iterable(encoded), self.ids.dtype))
            lengths.append(lengths[-1][-1] + np.cumsum([len(i) for i in encoded]))
        self.ids, self.starts = np.concatenate(ids), np.concatenate(lengths)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and how many each text has."""
        if len(self.codes) > self.max_words:
            self._keep_frequent()
        words, each = self.cut(texts)
        known = len(self.codes)
        codes = np.fromiter(map(self.codes.__getitem__, words), np.int64, len(words))
        if len(self.codes) > known:
            self._learn(list(islice(self.codes, known, None)))
        uses = np.bincount(codes, minlength=len(self.codes))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        lengths = self.starts[codes + 1] - self.starts[codes]
        before = np.concatenate([[0], np.cumsum(lengths)])
        source = np.arange(before[-1]) + np.repeat(self.starts[codes] - before[:-1], lengths)
        ends = np.cumsum(each)
        return self.ids[source].astype(np.uint32), before[ends] - before[ends - each]


class SpacedWordEncoder(WordEncoder):
    """Encodes texts with a byte-level tokenizer, which keeps white space as part of the word after it.

    Texts are cut before each space or line end that follows another character than white
    space; there the tokenizer always parts them too.
    """

    trial = ("Stone,", " a.", " UNDERSTANDINGLY", " Überstraße.", "garçon", "\nAn", "\n e")
    plain_word = re.compile("(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

    def spell(self, part: str) -> str:
        if part.isascii():
            return part.replace(" ", SPACE).replace("\n", LINE_END)
        return part.encode().decode("latin-1").translate(BYTES)

    def cut(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        words, each = [], []
        for text in texts:
            if MARK in text or BLANKS.search(text):
                own = INNER_SPACE.split(text)
            else:
                own = text.replace(" ", MARK + " ").replace("\n", MARK + "\n").split(MARK)
            words += own
            each.append(len(own))
        return words, np.array(each, np.int64)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, which remembers words from one task to the next."""
    return WordEncoder(path)


@lru_cache(maxsize=1)
def spaced_word_encoder(path: str) -> SpacedWordEncoder:
    """Like :func:`word_encoder`, for tokenizers that keep white space."""
    return SpacedWordEncoder(path, max_words=300_000)
