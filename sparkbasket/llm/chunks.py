"""Array helpers for work on many texts at once within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import TypeVar

import numpy as np

Text = TypeVar("Text", str, bytes)


def chunks(texts: Sequence[Text], size: int) -> Iterator[list[Text]]:
    """The texts in order, in lists of at most ``size`` characters; a longer text is a list of its own."""
    chunk, used = [], 0
    for text in texts:
        if chunk and used + len(text) > size:
            yield chunk
            chunk, used = [], 0
        chunk.append(text)
        used += len(text)
    if chunk:
        yield chunk


def fingerprints(chars: np.ndarray, starts: np.ndarray, next_starts: np.ndarray, stops: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit number for the characters of each slice, the same wherever the slice stands.

    Slices run from ``starts`` to ``next_starts``, or to ``stops`` where only a first part of each counts.
    """
    place = np.arange(starts[0], len(chars), dtype=np.uint64) - np.repeat(starts, next_starts - starts).astype(np.uint64)
    mixed = (chars[starts[0]:] + np.uint64(0x9E3779B97F4A7C15) * (place + np.uint64(1))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(32)
    if stops is not None:
        mixed[place >= np.repeat(stops - starts, next_starts - starts).astype(np.uint64)] = 0
    return np.add.reduceat(mixed, starts - starts[0])


def mixed(h: np.ndarray) -> np.ndarray:
    """The numbers with their bits spread, as a hash of a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def lower_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit number for every word of the texts, and where each text's words end.

    Words are split at ASCII white space, A-Z in lower case.
    """
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    data = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint64)
    blank = np.append((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)), True)
    starts, stops = np.flatnonzero(~blank & np.append(True, blank[:-1])), np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    words = mixed(fingerprints(data, starts, np.append(starts[1:], len(data)), stops)) if len(starts) else np.zeros(0, np.uint64)
    return words, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in encoded]))
