"""Match many glob patterns at once with a bit-parallel automaton.

The algorithm is Shift-And with repeated classes (Navarro and Raffinot, "Flexible Pattern Matching in Strings", 2002).
A pattern has one start bit and one bit per character it must consume; a bit is set while the input read so far
matches the pattern up to that point. The bits of all patterns are packed into an array of 64-bit words, and one
step per character advances them all, with no backtracking:

    state = (state << 1) & entered[character]  |  state & kept[character]

``kept`` holds the bits followed by a star. No character enters a start bit, so nothing shifts into the next pattern.

Most patterns fail within the *head* of a text: the prefix up to the first ``/``, which for a URL is the host. Each
distinct head is therefore scanned once, and the *tails* that follow it use only the state words that are still
reachable. The head scan also skips state words whose patterns all require a *label* (a literal between two dots) that
the head lacks. Matching time per text is thus nearly independent of how many other sites the patterns cover.

In a pattern, ``?`` matches one character and ``*`` any number, excluding ``/``; ``**`` matches anything; ``[a-z]`` and
``[!a-z]`` are character classes; and a backslash escapes the next character. A pattern must match the entire text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelcast.llm.batches import (
    to_code_points,
    hash_texts,
    lengths_to_offsets,
    segment_positions,
)

NO_MATCH = -1
# Cap the mask size because the automaton is sent to every executor. This allows about a million rules.
MAX_MASK_BYTES = 256 << 20
# Total number of state words per batch of texts, small enough to stay in the CPU cache.
WORDS_PER_STEP = 1 << 15
# When the patterns span many state words, this many heads share one selection of active words.
HEADS_PER_CHOICE = 64

_TOKEN = re.compile(
    r"(?P<stars>\*+)|(?P<one>\?)|\[(?P<negated>!?)(?P<members>.[^\]]*)\]|\\?(?P<literal>.)",
    re.DOTALL,
)
_RANGE = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_LABEL_END = re.compile("[./]")
# Sentinel label that is treated as present in every head.
_ANY_LABEL = ""


class _CharClass(NamedTuple):
    """A character class defined by inclusive code point ranges, optionally negated."""

    ranges: tuple[tuple[int, int], ...]
    negated: bool = False

    def holds(self, code_points: np.ndarray) -> np.ndarray:
        in_range = np.zeros(len(code_points), bool)
        for low, high in self.ranges:
            in_range |= (low <= code_points) & (code_points <= high)
        return in_range ^ self.negated


_NOTHING = _CharClass(())
_ANYTHING = _CharClass((), True)
_NO_SLASH = _CharClass(((ord("/"), ord("/")),), True)


def escape_glob(text: str) -> str:
    """Return a glob pattern that matches ``text`` literally."""
    return re.sub(r"[*?[\\]", r"\\\g<0>", text)


def _parse_pattern(pattern: str) -> list[tuple[_CharClass, _CharClass]]:
    """Return the character classes of the incoming transition and the self-loop for each state bit of a pattern."""
    bits = [(_NOTHING, _NOTHING)]
    for token in _TOKEN.finditer(pattern):
        if token["stars"]:
            bits[-1] = (bits[-1][0], _NO_SLASH if token["stars"] == "*" else _ANYTHING)
        elif token["one"]:
            bits.append((_NO_SLASH, _NOTHING))
        else:
            char_ranges = _RANGE.findall(token["members"] or token["literal"])
            ranges = tuple((ord(low), ord(high or low)) for low, high in char_ranges)
            bits.append((_CharClass(ranges, bool(token["negated"])), _NOTHING))
    return bits


def _required_labels(pattern: str) -> set[str]:
    """Return the complete literal labels in a pattern before the first token that can match a slash."""
    literal_runs = [""]
    for token in _TOKEN.finditer(pattern):
        if token["literal"]:
            literal_runs[-1] += token["literal"]
        else:
            literal_runs.append("")
        if token["literal"] == "/" or token["members"] or len(token["stars"] or "") > 1:
            break
    return {
        label for run in literal_runs for label in _LABEL_END.split(run)[1:-1] if label
    }


def _rarest_labels(patterns: Sequence[str]) -> np.ndarray:
    """Return the hash of each pattern's most selective label: the one required by the fewest patterns."""
    required = list(map(_required_labels, patterns))
    counts = Counter(label for labels in required for label in labels)
    rarest = [
        min(sorted(labels), key=counts.get, default=_ANY_LABEL) for labels in required
    ]
    return hash_texts(pa.array(rarest, pa.string()))


@dataclass(frozen=True)
class GlobAutomaton:
    """Glob patterns compiled to bitmasks. Code points that no pattern distinguishes share a *symbol* to save space.

    Attributes:
        symbol_starts: The lowest code point of each symbol.
        entered, kept: The transition mask and self-loop mask of each symbol.
        start, accepting: Masks of the first and last bit of every pattern.
        last_bits: The index of each pattern's last bit.
        labels, label_words: Sorted hashes of one required label per pattern, and the word holding that pattern's first bit.
    """

    symbol_starts: np.ndarray
    entered: np.ndarray
    kept: np.ndarray
    start: np.ndarray
    accepting: np.ndarray
    last_bits: np.ndarray
    labels: np.ndarray
    label_words: np.ndarray

    @classmethod
    def of(cls, patterns: Sequence[str]) -> GlobAutomaton:
        transitions: dict[_CharClass, list[int]] = {}
        self_loops: dict[_CharClass, list[int]] = {}
        first_bits = [0]
        for bits in map(_parse_pattern, patterns):
            for position, (transition_class, loop_class) in enumerate(
                bits, first_bits[-1]
            ):
                transitions.setdefault(transition_class, []).append(position)
                self_loops.setdefault(loop_class, []).append(position)
            first_bits.append(first_bits[-1] + len(bits))
        bounds = {
            bound
            for char_class in (*transitions, *self_loops)
            for low, high in char_class.ranges
            for bound in (low, high + 1)
        }
        symbol_starts = np.array(sorted({0, *bounds}))
        n_words = first_bits[-1] // 64 + 1
        if (n_bytes := 2 * 8 * len(symbol_starts) * n_words) > MAX_MASK_BYTES:
            raise ValueError(
                f"the masks of these patterns would take {n_bytes} bytes; apply them in several filters"
            )

        def build_mask(positions: Sequence[int]) -> np.ndarray:
            flags = np.zeros(64 * n_words, bool)
            flags[positions] = True
            return np.packbits(flags, bitorder="little").view("<u8")

        def build_mask_table(
            positions_by_class: dict[_CharClass, list[int]],
        ) -> np.ndarray:
            table = np.zeros((len(symbol_starts), n_words), np.uint64)
            for char_class, positions in positions_by_class.items():
                table[char_class.holds(symbol_starts)] |= build_mask(positions)
            return table

        last_bits = np.array(first_bits[1:], np.int64) - 1
        boundary_fields = build_mask(first_bits[:-1]), build_mask(last_bits), last_bits
        labels = _rarest_labels(patterns)
        label_order = np.argsort(labels)
        label_index = labels[label_order], np.array(first_bits)[label_order] // 64
        return cls(
            symbol_starts,
            build_mask_table(transitions),
            build_mask_table(self_loops),
            *boundary_fields,
            *label_index,
        )

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or ``NO_MATCH``."""
        heads, head_ids, tails = _split_heads_and_tails(texts)
        rows_by_head = np.argsort(head_ids, kind="stable")
        offsets = lengths_to_offsets(np.bincount(head_ids))
        matches = np.full(len(texts), NO_MATCH)
        for batch_head_ids, words, head_states in self._after_heads(heads):
            for rows in _batch_rows(
                rows_by_head[
                    offsets[batch_head_ids[0]] : offsets[batch_head_ids[-1] + 1]
                ],
                len(words),
            ):
                states = head_states[head_ids[rows] - batch_head_ids[0]]
                matches[rows] = self._first_accepted(
                    self._read(states, tails[rows], words), words
                )
        return matches

    def _after_heads(
        self, heads: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the head ids, reachable state words and states for each batch of heads that can still match."""
        chunk_size = max(HEADS_PER_CHOICE, WORDS_PER_STEP // len(self.start))
        for offset in range(0, len(heads), chunk_size):
            chunk = heads[offset : offset + chunk_size]
            start_words = self._words_to_start(chunk)
            words = self._reachable_words(start_words)
            initial_state = self.start[words] * np.isin(words, start_words)
            for head_ids in (
                _batch_rows(offset + np.arange(len(chunk)), len(words))
                if len(words)
                else ()
            ):
                states = self._read(
                    np.tile(initial_state, (len(head_ids), 1)), heads[head_ids], words
                )
                is_reachable = np.isin(
                    words, self._reachable_words(words[states.any(axis=0)])
                )
                if is_reachable.any():
                    yield head_ids, words[is_reachable], states[:, is_reachable]

    def _words_to_start(self, heads: np.ndarray) -> np.ndarray:
        """Return the state words holding the start bit of a pattern whose required label occurs in any of the heads."""
        head_labels = hash_texts(
            pa.array({_ANY_LABEL, *_LABEL_END.split(".".join(heads))}, pa.string())
        )
        starts, stops = (
            np.searchsorted(self.labels, head_labels, side)
            for side in ("left", "right")
        )
        return np.unique(
            self.label_words[
                np.repeat(starts, stops - starts) + segment_positions(stops - starts)
            ]
        )

    def _read(
        self, states: np.ndarray, texts: Sequence[str], words: np.ndarray
    ) -> np.ndarray:
        """Advance the given state ``words`` over each text. Texts are sorted longest first, so active rows form a prefix."""
        offsets, code_points = to_code_points(texts)
        symbols = np.searchsorted(self.symbol_starts, code_points, side="right") - 1
        lengths = np.diff(offsets)
        transitions, self_loops = (
            np.ascontiguousarray(masks[:, words]) for masks in (self.entered, self.kept)
        )
        longest_first = np.argsort(-lengths)
        states = states[longest_first]
        starts = offsets[longest_first]
        for position, n_active in enumerate(
            np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
        ):
            active_states = states[:n_active]
            current_symbols = symbols[starts[:n_active] + position]
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> 63
            active_states &= self_loops[current_symbols]
            active_states |= shifted & transitions[current_symbols]
        return states[np.argsort(longest_first)]

    def _reachable_words(self, active_words: np.ndarray) -> np.ndarray:
        """Return ``active_words`` plus the state words that follow each one, up to the next start bit.

        Each contiguous run of these words thus ends with a bit that stays clear, so nothing shifts across a gap.
        """
        next_starts = (
            self.last_bits.take(
                np.searchsorted(self.last_bits, 64 * active_words + 63), mode="clip"
            )
            + 1
        )
        lengths = next_starts // 64 - active_words + 1
        return np.unique(np.repeat(active_words, lengths) + segment_positions(lengths))

    def _first_accepted(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        accepted = states & self.accepting[words]
        first_nonzero = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), first_nonzero]
        lowest_bits = 64 * words[first_nonzero] + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0, np.searchsorted(self.last_bits, lowest_bits), NO_MATCH
        )


def _split_heads_and_tails(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text after its first slash and return the distinct heads, each text's head id, and the tails."""
    parts = [text.partition("/") for text in texts]
    head_to_id = {}
    head_ids = np.array(
        [
            head_to_id.setdefault(head + slash, len(head_to_id))
            for head, slash, _ in parts
        ],
        np.int64,
    )
    return (
        np.array(list(head_to_id), object),
        head_ids,
        np.array([tail for *_, tail in parts], object),
    )


def _batch_rows(rows: np.ndarray, n_words: int) -> list[np.ndarray]:
    """Split rows into batches of about ``WORDS_PER_STEP`` state words, given ``n_words`` per row."""
    batch_size = max(1, WORDS_PER_STEP // n_words)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]
