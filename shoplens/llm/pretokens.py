"""Split texts into pre-tokens without regular expressions.

The split is that of byte-level BPE vocabularies: contractions
('s 't 're 've 'm 'll 'd), runs of letters, of digits and of other signs,
each with at most one space before it, and runs of white space, of which the
last sign is left for what follows.

Every code point gets a symbol from its character class and its nearest
neighbours.  A symbol is a function from the kind of pre-token that is open
before it to the kind that is open after it.  Composing functions is
associative, so blocks of text are composed independently and side by side,
their results are chained, and a second pass reads off each state and with it
every boundary.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
"""Code points with Unicode's White_Space property."""

LETTER, NUMBER, OTHER, SPACE = range(4)

CLOSED, BLANK, LETTERS, NUMBERS, OTHERS, SPACES, ONE_MORE, TWO_MORE = range(8)
"""What is open: nothing, one space that may join what follows, a run, or a contraction with signs to come."""

(S_LETTER, S_NUMBER, S_OTHER, S_SPACE, S_LAST_BLANK, S_LAST_SPACE, S_SHORT, S_LONG, S_END) = range(9)
"""Symbols: the classes; a space or other white space before a visible sign; an apostrophe that could
start a contraction of one or two letters; the end of a document."""

BLOCK = 512


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a pre-token starts here) by symbol and state."""
    after, starts = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for symbol, run in ((S_LETTER, LETTERS), (S_NUMBER, NUMBERS), (S_OTHER, OTHERS)):
        after[symbol] = run
        starts[symbol, [run, BLANK]] = False
    after[S_SPACE], starts[S_SPACE, SPACES] = SPACES, False
    after[S_LAST_BLANK], after[S_LAST_SPACE] = BLANK, CLOSED
    for symbol, rest in ((S_SHORT, ONE_MORE), (S_LONG, TWO_MORE)):
        after[symbol] = rest
        after[symbol, [OTHERS, BLANK]] = OTHERS
        starts[symbol, [OTHERS, BLANK]] = False
    after[:, ONE_MORE], after[:, TWO_MORE] = CLOSED, ONE_MORE
    starts[:, [ONE_MORE, TWO_MORE]] = False
    after[S_END] = CLOSED
    return after, starts


AFTER, STARTS = _tables()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The class of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    letters = {"Lu", "Ll", "Lt", "Lm", "Lo"}
    numbers = {"Nd", "Nl", "No"}
    category = unicodedata.category
    for point in range(0x110000):
        kind = category(chr(point))
        if kind in letters:
            kinds[point] = LETTER
        elif kind in numbers:
            kinds[point] = NUMBER
    kinds[list(WHITE_SPACE)] = SPACE
    return kinds


def _symbols(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One symbol per code point; ``ends`` are the positions that hold the end of a document."""
    kinds = _classes()[points]
    kinds[ends] = 4
    symbols = np.array([S_LETTER, S_NUMBER, S_OTHER, S_SPACE, S_END], np.uint8)[kinds]
    last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] < SPACE))
    symbols[last] = np.where(points[last] == 32, S_LAST_BLANK, S_LAST_SPACE)
    quotes = np.flatnonzero((points == 39) & (kinds == OTHER))
    if len(quotes):
        padded = np.concatenate([points, np.zeros(2, points.dtype)])
        one, two = padded[quotes + 1], padded[quotes + 2]
        a = lambda c: ord(c)
        short = (one == a("s")) | (one == a("t")) | (one == a("m")) | (one == a("d"))
        long = (((one == a("r")) | (one == a("v"))) & (two == a("e"))) | ((one == a("l")) & (two == a("l")))
        symbols[quotes[short]] = S_SHORT
        symbols[quotes[long]] = S_LONG
    return symbols


def pretoken_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions at which a pre-token starts.

    ``points`` holds the code points of documents one after another, each
    followed by one extra position, listed in ``ends``, that marks its end.
    The marks count as starts, so that differences of starts give lengths.
    """
    size = len(points)
    blocks = -(-size // BLOCK)
    symbols = np.full(blocks * BLOCK, S_END, np.uint8)
    symbols[:size] = _symbols(points, ends)
    columns = np.ascontiguousarray(symbols.reshape(blocks, BLOCK).T)
    flat = AFTER.reshape(-1)
    whole = np.tile(np.arange(8, dtype=np.uint8), (blocks, 1))
    for column in columns:
        whole = flat[(column.astype(np.intp) << 3)[:, None] + whole]
    state, entry = CLOSED, np.zeros(blocks, np.uint8)
    for i, composed in enumerate(whole.tolist()):
        entry[i] = state
        state = composed[state]
    states = np.empty((BLOCK, blocks), np.uint8)
    for i, column in enumerate(columns):
        states[i] = entry
        entry = flat[(column.astype(np.intp) << 3) + entry]
    begun = STARTS.reshape(-1)[(columns.astype(np.intp) << 3) + states].T.reshape(-1)[:size]
    return np.flatnonzero(begun | (symbols[:size] == S_END))
