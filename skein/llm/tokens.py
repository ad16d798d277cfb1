"""Token ids of whole texts, with each distinct word encoded once while it is remembered."""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer

KEPT = 300_000
GROUP_BYTES = 1 << 20
# How byte-level vocabularies write bytes: printable ones as themselves, the others as characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHERS = sorted({*range(256)} - PRINTABLE)
WRITTEN = "".join(chr(b if b in PRINTABLE else 256 + OTHERS.index(b)) for b in range(256))

# Latin letters without combining marks, and perhaps a run of ASCII signs behind them.
LATIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-įĴ-ň]+)([!-/:-@\[-`{-~]*)").fullmatch
SPACE = re.compile(rb"[ \t-\r]")


def slices(texts: list[memoryview]) -> Iterator[list[tuple[int, memoryview]]]:
    """(number of the text, part of it) in groups of about ``GROUP_BYTES``; long texts are cut at white space."""
    group, size = [], 0
    for n, text in enumerate(texts):
        at = 0
        while at < len(text):
            gap = SPACE.search(text, at + GROUP_BYTES) if len(text) > at + GROUP_BYTES else None
            stop = gap.end() if gap else len(text)
            group.append((n, text[at:stop]))
            size, at = size + stop - at, stop
            if size >= GROUP_BYTES:
                yield group
                group, size = [], 0
    if group:
        yield group


def taken(ids: np.ndarray, ends: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists number ``at`` of those that lie end to end in ``ids``: joined, and their sizes."""
    first = ends[at]
    size = ends[at + 1] - first
    stop = np.cumsum(size)
    return ids[np.repeat(first - stop + size, size) + np.arange(size.sum())], size


class WordEncoder:
    """Ids as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them, for tokenizers that drop white space.

    Such a tokenizer encodes the pieces between white space on their own, so a
    text's ids are those of its words in order.  Where it also folds case and
    keeps letters apart from other signs, a word of Latin letters goes straight
    to its vocabulary model, and the signs behind it are added.  All spellings
    of a word share its ids.

    Beyond ``KEPT`` words the half that was used most stays.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.index: dict[bytes, int] = {}
        self.parts, self.uses = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
        self.pieces = {"": 0}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(2, np.int64)
        whole = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        samples = itertools.product(("word", "été", "zürich"), (",", "!?", "'"))
        self.direct = all(self.letters(w) + whole(m) == whole(w.title() + m) for w, m in samples)

    def letters(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(WRITTEN)
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def learn(self, words: list[bytes]) -> None:
        pieces, parts, new, other = self.pieces, [], [], []
        for text in b"\n".join(words).decode("utf-8", "replace").split("\n"):
            match = LATIN(text) if self.direct else None
            stem, mark = match.groups() if match else ("", text)
            stem = stem.lower()
            if stem not in pieces:
                pieces[stem] = len(pieces)
                new.append(self.letters(stem))
            if mark not in pieces:
                pieces[mark] = len(pieces)
                new.append(None)
                other.append(mark)
            parts += pieces[stem], pieces[mark]
        rest = iter(self.tokenizer.encode_batch_fast(other, add_special_tokens=False))
        new = [next(rest).ids if ids is None else ids for ids in new]
        sizes = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
        self.ids = np.concatenate([self.ids, np.array([*itertools.chain.from_iterable(new)], np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + sizes])
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.parts = np.concatenate([self.parts, np.reshape(parts, (-1, 2))])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def forget(self) -> None:
        """Keep the words used most, and what they consist of."""
        keep = np.sort(np.argsort(-self.uses, kind="stable")[: KEPT // 2])
        names = [*self.index]
        self.index = {names[i]: n for n, i in enumerate(keep.tolist())}
        self.uses, parts = self.uses[keep] // 2, self.parts[keep]
        used = np.union1d(parts, 0)
        names = [*self.pieces]
        self.pieces = {names[i]: n for n, i in enumerate(used.tolist())}
        self.parts = np.searchsorted(used, parts)
        self.ids, sizes = taken(self.ids, self.ends, used)
        self.ends = np.append(0, np.cumsum(sizes))

    def encode(self, texts: list[memoryview]) -> list[np.ndarray]:
        """The ids of each UTF-8 text."""
        out = [[] for _ in texts]
        for group in slices(texts):
            if len(self.index) > KEPT:
                self.forget()
            split = [bytes(part).split() for _, part in group]
            words = [*itertools.chain.from_iterable(split)]
            at = np.fromiter(map(self.index.get, words, itertools.repeat(-1)), np.int64, len(words))
            gaps = np.flatnonzero(at < 0)
            if len(gaps):
                unknown = [words[i] for i in gaps.tolist()]
                self.learn([*dict.fromkeys(unknown)])
                at[gaps] = np.fromiter(map(self.index.__getitem__, unknown), np.int64, len(unknown))
            self.uses += np.bincount(at, minlength=len(self.uses))
            ids, sizes = taken(self.ids, self.ends, self.parts[at].ravel())
            stops = np.append(0, np.cumsum(sizes))[2 * np.cumsum([len(w) for w in split])].tolist()
            for (n, _), start, stop in zip(group, [0, *stops], stops):
                out[n].append(ids[start:stop])
        return [found[0] if len(found) == 1 else np.concatenate([*found, np.zeros(0, np.uint32)]) for found in out]


@functools.lru_cache(maxsize=1)
def shared_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process: later tasks find the words that earlier ones learnt."""
    return WordEncoder(path)
