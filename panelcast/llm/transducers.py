"""Finite-state transducers for byte-level BPE: encoding bytes to tokens, and decoding token bytes to text."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from os.path import commonprefix

from panelcast.llm.caches import BoundedCache

MAX_TRANSITIONS = 300_000
NO_MERGE = 1 << 62


class MergeTransducer:
    """A deterministic transducer from bytes to token ids, built lazily from a BPE merge table.

    The underlying nondeterministic machine tracks candidate start positions for the current token. A candidate stays
    active while the bytes after it are a proper prefix of some token. Merges never cross a final token boundary, so
    each candidate determines all tokens before it. A deterministic state represents all active candidates and is keyed
    by the pending (not yet emitted) bytes. A transition emits the common prefix of the candidates' token sequences.
    The number of pending bytes is bounded by the merge table alone (Berglund and van der Merwe, "Formalizing BPE
    Tokenization", 2023), so encoding takes linear time for a piece of any length.

    Transitions are compiled on first use and cached. The cache is cleared when it reaches ``max_transitions`` entries.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        self._ranks = ranks
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._unfinished = {token[:end] for token in ranks for end in range(len(token))}
        self._final_output = BoundedCache(self._merged, max_transitions // 2)
        self._transitions: list[dict[bytes, tuple[bytes, tuple[int, ...]]]] = [
            {} for _ in range(256)
        ]
        self._max_transitions = max_transitions
        self.n_transitions = 0

    def feed(self, state: bytes, data: bytes) -> tuple[bytes, list[int]]:
        """Consume ``data`` from ``state`` (initially empty) and return the next state and the emitted token ids."""
        ids: list[int] = []
        transitions = self._transitions
        for byte in data:
            state, emitted = transitions[byte].get(state) or self._compile(state, byte)
            ids += emitted
        return state, ids

    def finish(self, state: bytes) -> tuple[int, ...]:
        """Return the remaining token ids for a piece that ends in ``state``."""
        return self._final_output[state]

    def encode(self, piece: bytes) -> list[int]:
        """Encode a complete piece to token ids. A piece found in the vocabulary maps directly to its id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        state, ids = self.feed(b"", piece)
        return [*ids, *self.finish(state)]

    def _compile(self, state: bytes, byte: int) -> tuple[bytes, tuple[int, ...]]:
        if self.n_transitions >= self._max_transitions:
            for cache in self._transitions:
                cache.clear()
            self.n_transitions = 0
        pending = state + bytes([byte])
        candidates = [
            start
            for start in range(len(pending) + 1)
            if pending[start:] in self._unfinished
        ]
        emitted = (
            commonprefix([self.finish(pending[:start]) for start in candidates])
            if candidates[0]
            else ()
        )
        transition = pending[sum(self._lengths[rank] for rank in emitted) :], emitted
        self._transitions[byte][state] = transition
        self.n_transitions += 1
        return transition

    def _merged(self, pending: bytes) -> tuple[int, ...]:
        """Apply BPE merges to a state's few pending bytes, lowest rank first and leftmost first on ties."""
        parts = [bytes([byte]) for byte in pending]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, NO_MERGE)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == NO_MERGE:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return tuple(self._ranks[part] for part in parts)


# Well-formed UTF-8 sequences per the Unicode standard: state -> [(min byte, max byte, next state)].
UTF8_RULES = {
    "ready": [
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ],
    "one more": [(0x80, 0xBF, "ready")],
    "two more": [(0x80, 0xBF, "one more")],
    "three more": [(0x80, 0xBF, "two more")],
    "after E0": [(0xA0, 0xBF, "one more")],
    "after ED": [(0x80, 0x9F, "one more")],
    "after F0": [(0x90, 0xBF, "two more")],
    "after F4": [(0x80, 0x8F, "two more")],
}
UTF8_TRANSITIONS = {
    (state, byte): next_state
    for state, rules in UTF8_RULES.items()
    for min_byte, max_byte, next_state in rules
    for byte in range(min_byte, max_byte + 1)
}


class IncrementalUtf8Decoder:
    """A streaming UTF-8 decoder that buffers multi-byte characters split across token boundaries.

    Regardless of chunking, the output matches decoding all bytes at once with U+FFFD for malformed sequences.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, data: bytes) -> str:
        data = self._held + data
        state, n_pending = "ready", 0
        # UTF-8 resynchronizes at every lead byte, so the last three bytes determine the state.
        for byte in data[-3:]:
            if (state, byte) not in UTF8_TRANSITIONS:
                state, n_pending = "ready", 0
            state = UTF8_TRANSITIONS.get((state, byte), "ready")
            n_pending = 0 if state == "ready" else n_pending + 1
        n_complete = len(data) - n_pending
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the input ended mid-character and an empty string otherwise."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
