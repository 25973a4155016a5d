"""Reads many texts at once, one symbol of each per step, so that an automaton's moves are array operations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


def pieces(texts: Iterable[bytes], most: int = 4_000_000) -> Iterator[list[bytes]]:
    """Runs of neighbouring texts of about `most` bytes together; a longer text is a run of its own."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


class Lanes:
    """Texts cut into lanes of up to `width` symbols that are read side by side.

    Each lane also reads the `lead` symbols before its first one. An automaton whose state
    depends on the last `lead` symbols only is then in the state of an uncut text. Every text
    starts with `lead` symbols of padding and has at least one lane.

    symbols: those of all texts in a row; size: how many each text has.
    """

    def __init__(self, symbols: np.ndarray, size: np.ndarray, width: int, lead: int = 0):
        self.symbols = symbols
        count = np.maximum(1, -(-(size - lead) // width))
        owner = np.repeat(np.arange(len(size)), count)
        part = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        length = np.minimum(width, size[owner] - lead - part * width) + lead
        order = np.argsort(-length, kind="stable")
        self.texts, self.owner = len(size), owner[order]
        self.start = ((np.cumsum(size) - size)[owner] + part * width)[order]
        self.length = length[order]

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Step number and the next symbol of each lane that goes on; the longest lanes come first."""
        going = len(self.length) - np.searchsorted(self.length[::-1], np.arange(self.length.max(initial=0)), side="right")
        for step, k in enumerate(going):
            yield step, self.symbols[self.start[:k] + step]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of the lanes' values by text."""
        return np.bincount(self.owner, weights=values, minlength=self.texts)
