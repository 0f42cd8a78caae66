"""Lazily built finite-state transducers for encoding bytes to BPE tokens and decoding tokens to text.

Text is repetitive, so after warm-up nearly every transition is a single cache lookup, and only the states
that a corpus actually visits are created.
"""

import base64
import marshal
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import takewhile
from typing import Any

import numpy as np

Hypotheses = tuple[tuple[tuple[int, ...], bytes], ...]

MAX_STATES = 250_000
END_OF_PIECE = 256
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
# Well-formed UTF-8 sequences, as (lead byte range, sequence length, second byte range).
UTF8_LEADS = (
    (range(0x00, 0x80), 1, None),
    (range(0xC2, 0xE0), 2, range(0x80, 0xC0)),
    (range(0xE0, 0xE1), 3, range(0xA0, 0xC0)),
    (range(0xE1, 0xED), 3, range(0x80, 0xC0)),
    (range(0xED, 0xEE), 3, range(0x80, 0xA0)),
    (range(0xEE, 0xF0), 3, range(0x80, 0xC0)),
    (range(0xF0, 0xF1), 4, range(0x90, 0xC0)),
    (range(0xF1, 0xF4), 4, range(0x80, 0xC0)),
    (range(0xF4, 0xF5), 4, range(0x80, 0x90)),
)
UTF8_CONTINUATION = range(0x80, 0xC0)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a BPE rank file, where each line holds a base64 token and its rank, which is also its id."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must have a token for every byte")
    return ranks


class _LazyTransducer(dict):
    """The transition table of a deterministic transducer. ``_step`` computes each arc on first use.

    State ids are multiples of the number of symbols, so ``state + symbol`` is the key of an arc, which holds
    the output and the next state. Each state's label (the value it represents) is stored serialized. At
    ``max_states`` the cache is cleared and rebuilt, which costs time but changes no output. State 0 is ``START``.
    """

    START: Any

    def __init__(self, n_symbols: int, max_states: float):
        self._n_symbols = n_symbols
        self._max_states = max_states
        self._forget()

    def _step(self, label: Any, symbol: int) -> tuple[Any, Any]:
        """Return the output and the label of the next state."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.clear()
        self._states, self._labels, self._outputs = {}, [], {}
        self._state(self.START)

    def _state(self, label: Any) -> int:
        # Marshal version 2 serializes equal values to identical bytes.
        serialized = marshal.dumps(label, 2)
        if serialized not in self._states:
            self._states[serialized] = len(self._labels) * self._n_symbols
            self._labels.append(serialized)
        return self._states[serialized]

    def _label(self, state: int) -> Any:
        return marshal.loads(self._labels[state // self._n_symbols])

    def __missing__(self, key: int) -> tuple[Any, int]:
        output, label = self._step(self._label(key), key % self._n_symbols)
        if len(self._labels) >= self._max_states:
            self._forget()
            return output, self._state(label)
        arc = self[key] = self._outputs.setdefault(output, output), self._state(label)
        return arc


class MergeTransducer(_LazyTransducer):
    """Encodes bytes in one left-to-right pass, with the same result as merging pairs by rank.

    A token sequence is a BPE encoding if and only if every adjacent pair is the encoding of its own bytes
    (Berglund and van der Merwe, 2023). A nondeterministic automaton can therefore guess token boundaries and
    validate adjacent pairs. Each state of its subset construction is the set of active hypotheses, each made of
    the ids completed but not yet emitted and the bytes of a partial token. An id is emitted once all hypotheses
    agree on it. Wrong hypotheses are pruned within a few tokens; this delay depends on the vocabulary, not the input.
    """

    START: Hypotheses = (((), b""),)

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = MAX_STATES):
        super().__init__(END_OF_PIECE + 1, max_states)
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:length] for token in ranks for length in range(1, len(token))
        }

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids of one piece of text. A piece that is itself a token is never split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        return self._run(0, (*piece, END_OF_PIECE))[0]

    def feed(
        self, data: bytes, hypotheses: Hypotheses = START
    ) -> tuple[list[int], Hypotheses]:
        """Consume more bytes, and return the ids that no later byte can change and the hypotheses to resume from."""
        ids, state = self._run(self._state(hypotheses), data)
        return ids, self._label(state)

    def finish(self, hypotheses: Hypotheses) -> list[int]:
        """Return the ids pending at end of input: those of the last hypothesis, which ends on a token boundary."""
        return list(hypotheses[-1][0])

    def _run(self, state: int, symbols: Iterable[int]) -> tuple[list[int], int]:
        ids, get_cached_arc = [], self.get
        for symbol in symbols:
            emitted, state = get_cached_arc(state + symbol) or self[state + symbol]
            ids += emitted
        return ids, state

    def _step(
        self, hypotheses: Hypotheses, byte: int
    ) -> tuple[tuple[int, ...], Hypotheses]:
        if byte == END_OF_PIECE:
            return tuple(self.finish(hypotheses)), self.START
        active, completed_ids = [], None
        for pending_ids, partial_token in hypotheses:
            partial_token += bytes([byte])
            if partial_token in self._unfinished:
                active.append((pending_ids, partial_token))
            if (
                completed_ids is None
                and partial_token in self._ranks
                and self._survive_merging(*pending_ids[-1:], self._ranks[partial_token])
            ):
                completed_ids = (*pending_ids, self._ranks[partial_token])
        active.append((completed_ids, b""))
        common_prefix_len = len(
            list(
                takewhile(
                    lambda ids: len(set(ids)) == 1,
                    zip(*(pending_ids for pending_ids, _ in active)),
                )
            )
        )
        return completed_ids[:common_prefix_len], tuple(
            (pending_ids[common_prefix_len:], partial_token)
            for pending_ids, partial_token in active
        )

    def _survive_merging(self, *ids: int) -> bool:
        """Return whether merging the bytes of one or two tokens by rank reproduces exactly those tokens."""
        tokens = [self._tokens[token_id] for token_id in ids]
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == tokens


class TextTransducer(_LazyTransducer):
    """Incrementally decodes token ids to text. Its state is the incomplete UTF-8 sequence left by earlier tokens.

    As Unicode recommends, each maximal subpart of an ill-formed sequence is replaced by one U+FFFD.
    """

    START = b""

    def __init__(self, ranks: Mapping[bytes, int]):
        # UTF-8 has fewer than 18,000 incomplete sequences, so the state cache never needs to be cleared.
        super().__init__(max(ranks.values()) + 1, math.inf)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._leads = {
            byte: (length, second_range)
            for lead_range, length, second_range in UTF8_LEADS
            for byte in lead_range
        }
        # Lookup arrays for the start state's self-loops. The last slot is a sentinel for out-of-range ids.
        self._whole, self._is_whole = np.empty(self._n_symbols + 1, object), np.zeros(
            self._n_symbols + 1, bool
        )
        for token, rank in ranks.items():
            if REPLACEMENT_CHARACTER not in (
                characters := token.decode(errors="replace")
            ):
                self._whole[rank], self._is_whole[rank] = characters, True

    def decode(self, ids: Sequence[int]) -> str:
        """Decode all ids at once, with the same text as ``stream``. Only tokens that split a character leave the start state."""
        ids = np.asarray(ids, np.int64)
        lookup_indices = ids.clip(-1, self._n_symbols)
        pieces = self._whole[lookup_indices].tolist()
        position = 0
        state = 0
        for split_position in np.flatnonzero(~self._is_whole[lookup_indices]).tolist():
            position = max(position, split_position)
            while position == split_position or (state and position < len(ids)):
                pieces[position], state = self._arc(state, ids.item(position))
                position += 1
        return "".join(pieces) + (REPLACEMENT_CHARACTER if state else "")

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Yield, for each id, the characters that it completes."""
        state = 0
        for token_id in ids:
            characters, state = self._arc(state, token_id)
            yield characters
        if state:
            yield REPLACEMENT_CHARACTER

    def _arc(self, state: int, token_id: int) -> tuple[str, int]:
        if token_id not in self._tokens:
            raise ValueError(f"The vocabulary has no id {token_id}")
        return self[state + token_id]

    def _step(self, pending: bytes, token_id: int) -> tuple[str, bytes]:
        characters = []
        for byte in self._tokens[token_id]:
            if pending and byte not in (
                self._leads[pending[0]][1] if len(pending) == 1 else UTF8_CONTINUATION
            ):
                characters.append(REPLACEMENT_CHARACTER)
                pending = b""
            pending += bytes([byte])
            if pending[0] not in self._leads:
                characters.append(REPLACEMENT_CHARACTER)
                pending = b""
            elif len(pending) == self._leads[pending[0]][0]:
                characters.append(pending.decode())
                pending = b""
        return "".join(characters), pending
