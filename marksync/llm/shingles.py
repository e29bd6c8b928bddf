"""Hash the words of many texts at once, and the runs of successive words they form."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WORDS = 5
#: Texts hashed together, in bytes; a longer text is hashed alone and whole.
GROUP_BYTES = 1 << 20

_IS_WORD = np.ones(257, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32, 256]] = False
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def groups_of_texts(texts: Iterable[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts as UTF-8 with ASCII letters in lower case, in groups; each with the place of its first."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode().lower())
        size += len(held[-1])
        if size >= GROUP_BYTES:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def word_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one buffer, where each word starts and ends in it, and the index of its text."""
    joined = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    inside = _IS_WORD[joined]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    firsts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return joined, edges[::2], edges[1::2], np.searchsorted(firsts, edges[::2], side="right") - 1


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the index of the text it stands in."""
    joined, starts, ends, owners = word_places(texts)
    # A word's hash is a polynomial over its bytes, taken from running sums over the whole buffer.
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[joined] * powers(_BASE, len(joined)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(joined))[starts]), owners


def shingle_hashes(texts: list[bytes], length: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``length`` words, and the index of its text.

    A text of fewer words has one run, all of it; one without words has none.
    """
    words, owners = word_hashes(texts)
    if not len(words):
        return words, owners
    weights = powers(0xD1342543DE82EF95, length)
    n_words = np.bincount(owners, minlength=len(texts))
    firsts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
    runs = np.zeros(len(words), np.uint64)
    is_run = np.zeros(len(words), bool)
    whole = len(words) - length + 1
    if whole > 0:
        is_run[:whole] = owners[:whole] == owners[length - 1 :]
        runs[:whole] = sum((words[k : k + whole] * weights[k] for k in range(1, length)), words[:whole])
    short = n_words[owners[firsts]] < length
    if short.any():
        place = np.arange(len(words)) - np.repeat(firsts, n_words[n_words > 0])
        is_run[firsts[short]] = True
        runs[firsts[short]] = np.add.reduceat(words * weights[np.minimum(place, length - 1)], firsts)[short]
    return mixed(runs[is_run]), owners[is_run]


def counted(terms: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each owner, sorted, with their counts.  ``owners`` must be in order."""
    terms = terms.copy()
    ends = np.flatnonzero(np.r_[owners[1:] != owners[:-1], True]) + 1 if len(terms) else []
    start = 0
    for end in ends:
        terms[start:end].sort()
        start = end
    new = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])]) if len(terms) else []
    new = np.asarray(new, np.int64)
    return terms[new], owners[new], np.diff(np.r_[new, len(terms)])
