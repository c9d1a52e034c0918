"""Find credentials in texts by pattern and by learned format.

Three patterns find keyed assignments, access keys and long hexadecimal
strings.  Their values are labelled credentials, from which a probabilistic
automaton is inferred: the strings form a prefix tree over character kinds,
and states whose continuations agree within a Hoeffding bound are merged.
Every other long run of credential characters is then scored by how likely
the automaton is to produce its format, and added where it is about as likely
as the labelled ones and mixes letters with digits: letters alone make words
and names, digits alone make numbers, however likely their format is.
"""

from __future__ import annotations

import math
import re
from collections import deque

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text_arrays import with_text_columns

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "format")

_ASSIGN = re.compile(ASSIGN, re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_QUICK = {"assign": "(?i)" + ASSIGN.replace("_.=-]+", "_.=-]{8}"), "access": "AKIA[A-Z0-9]{12}", "hex": "[0-9a-f]{32}",
          "format": "[A-Za-z0-9+/_=-]{16}"}
"""Necessary conditions, checked over a whole batch before a text is searched."""

SAMPLE = 2_000
"""How many distinct labelled credentials the automaton is inferred from, at most."""

CONFIDENCE = 0.05
END = "$"


def format_of(text: str) -> str:
    """The kind of each character: hexadecimal or other letters by case, digits, and signs as they are."""
    return text.translate(_FORMAT)


_FORMAT = {**{ord(c): "a" for c in "abcdef"}, **{ord(c): "z" for c in "ghijklmnopqrstuvwxyz"},
           **{ord(c): "A" for c in "ABCDEF"}, **{ord(c): "Z" for c in "GHIJKLMNOPQRSTUVWXYZ"},
           **{ord(c): "0" for c in "0123456789"}}


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible prefix-tree states."""

    def __init__(self, strings: list[str], confidence: float = CONFIDENCE):
        self.counts: list[dict[str, int]] = [{}]
        self.next: list[dict[str, int]] = [{}]
        for string in strings:
            state = 0
            for sign in [*string, END]:
                self.counts[state][sign] = self.counts[state].get(sign, 0) + 1
                if sign != END:
                    if sign not in self.next[state]:
                        self.next[state][sign] = len(self.counts)
                        self.counts.append({})
                        self.next.append({})
                    state = self.next[state][sign]
        self._bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        scores = sorted(self.score(s) for s in strings)
        self.threshold = scores[len(scores) // 100] if scores else math.inf

    def _agree(self, a: int, b: int) -> bool:
        """Whether the two states' continuations differ by no more than chance explains."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            x, y = self.counts[a], self.counts[b]
            n, m = sum(x.values()), sum(y.values())
            if n and m:
                limit = self._bound * (n ** -0.5 + m ** -0.5)
                if any(abs(x.get(s, 0) / n - y.get(s, 0) / m) > limit for s in {*x, *y}):
                    return False
            pairs += [(self.next[a][s], t) for s, t in self.next[b].items() if s in self.next[a]]
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the subtree at ``b`` to the state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            for sign, n in self.counts[b].items():
                self.counts[a][sign] = self.counts[a].get(sign, 0) + n
            for sign, target in self.next[b].items():
                if sign in self.next[a]:
                    pairs.append((self.next[a][sign], target))
                else:
                    self.next[a][sign] = target

    def _merge_states(self) -> None:
        kept, known = [0], {0}
        open_edges = deque((0, s) for s in sorted(self.next[0]))
        while open_edges:
            source, sign = open_edges.popleft()
            state = self.next[source][sign]
            if state in known:
                continue
            same = next((k for k in kept if self._agree(k, state)), None)
            if same is None:
                kept.append(state)
                known.add(state)
                open_edges.extend((state, s) for s in sorted(self.next[state]))
            else:
                self.next[source][sign] = same
                self._fold(same, state)
                open_edges.extend((k, s) for k in kept for s in sorted(self.next[k]) if self.next[k][s] not in known)
        self.states = len(kept)

    def score(self, string: str) -> float:
        """Mean log-likelihood per sign of a format string; minus infinity if the automaton cannot produce it."""
        state, total = 0, 0.0
        for sign in string:
            counts = self.counts[state]
            if sign not in self.next[state]:
                return -math.inf
            total += math.log(counts[sign] / sum(counts.values()))
            state = self.next[state][sign]
        return total / max(1, len(string))

    def accepts(self, text: str) -> bool:
        """Whether the text has letters and digits, in a format about as likely as those of labelled credentials."""
        likely = self.score(format_of(text)) >= self.threshold
        return likely and any(c.isdigit() for c in text) and any(c.isalpha() for c in text)


def base_spans(text: str, quick: tuple[bool, ...] = (True, True, True)) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the pattern matches, in code points, leftmost and non-overlapping within a kind."""
    spans = []
    if quick[0]:
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if quick[1]:
        spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    if quick[2]:
        spans += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return spans


def find_spans(text: str, automaton: Automaton | None, quick: tuple[bool, ...] = (True,) * 4) -> list[tuple[str, int, int]]:
    """All spans by start and kind: the pattern matches, and runs of a learned format that lie in none of them."""
    spans = base_spans(text, quick[:3])
    if automaton and quick[3]:
        taken = [(a, b) for _, a, b in spans]
        spans += [("format", m.start(), m.end()) for m in _CANDIDATE.finditer(text)
                  if not any(a <= m.start() and m.end() <= b for a, b in taken) and automaton.accepts(m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _quick_checks(texts: pa.Array) -> list[tuple[bool, ...]]:
    return list(zip(*[pc.fill_null(pc.match_substring_regex(texts, _QUICK[k]), False).to_pylist() for k in KINDS]))


def learn_formats(documents: DataFrame, sample: int = SAMPLE, longest: int = 512) -> Automaton | None:
    """The automaton of the credentials that the patterns label; None if there are none.

    At most ``sample`` distinct values of up to ``longest`` characters are
    used, chosen by hash, so the prefix tree has a bounded size.
    """
    def values(texts: pa.Array) -> list[pa.Array]:
        found = []
        for text, quick in zip(texts.to_pylist(), _quick_checks(texts)):
            spans = base_spans(text, quick[:3]) if any(quick[:3]) else []
            found.append([_ASSIGN.match(text, a)[2] if kind == "assign" else text[a:b] for kind, a, b in spans])
        return [pa.array(found, pa.list_(pa.string()))]

    labelled = with_text_columns(documents, "credentials array<string>", values, keep=[]).select(
        F.explode("credentials").alias("value")).where(F.length("value") <= longest).distinct()
    chosen = [r["value"] for r in labelled.orderBy(F.xxhash64("value"), "value").limit(sample).collect()]
    return Automaton([format_of(v) for v in chosen]) if chosen else None


def find_secrets(documents: DataFrame, automaton: Automaton | None, keep: list[str] | None = None) -> DataFrame:
    """``documents`` plus ``secrets``: kind, start and end (code points) of every span in each whole text.

    Null and empty texts have none.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, automaton, q)] if any(q) else []
                 for t, q in zip(texts.to_pylist(), _quick_checks(texts))]
        return [pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]

    return with_text_columns(documents, "secrets array<struct<kind:string,start:int,end:int>>", compute, keep=keep)


def mask_secrets(documents: DataFrame, automaton: Automaton | None, mask: str = "[SECRET]") -> DataFrame:
    """``documents`` with every span of secrets in ``text`` replaced by ``mask``; the other columns stay.

    Overlapping spans are replaced together.  A null text stays null.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        masked = []
        for text, quick in zip(texts.to_pylist(), _quick_checks(texts)):
            parts, done = [], 0
            for _, start, end in find_spans(text, automaton, quick) if any(quick) else []:
                if start >= done:
                    parts += [text[done:start], mask]
                done = max(done, end)
            masked.append(text if not parts else "".join([*parts, text[done:]]))
        return [pa.array(masked, pa.string())]

    return with_text_columns(documents, "text string", compute).select(*documents.columns)
