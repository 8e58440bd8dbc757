"""A BPE tokenizer compiled into a deterministic transducer that counts tokens.

The transducer reads code points, and each transition is annotated with the number of tokens it
finalises (see ``tokenizer_rules``). BPE has bounded lookahead, so the state space is finite but far
too large to enumerate. As in a lazy DFA regex engine, each transition is compiled on first use.
"""

import json
import re

import numpy as np

from matchlake.llm.tokenizer_rules import NO_PIECE, SPECIAL, get_tokenizer_rules
from matchlake.llm.words import GOLDEN_GAMMA

START_STATE = 0

_CODE_POINT_BITS = 21
_COUNT_BITS = 16


class Transducer:
    """Caches compiled transitions in a hash table for vectorised lookup across text chunks.

    A transition is recompiled if it was evicted, or if the cache was cleared after exceeding
    ``max_states`` states. This bounds memory use without affecting token counts.
    """

    def __init__(
        self, tokenizer_json: str, max_states: int = 600_000, table_bits: int = 22
    ):
        self._rules = get_tokenizer_rules(tokenizer_json)(tokenizer_json)
        self._max_states = max_states
        self._table_bits = table_bits
        special_tokens = [
            token["content"] for token in json.loads(tokenizer_json)["added_tokens"]
        ]
        longest_first = sorted([*special_tokens, SPECIAL], key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)))
        self._reset()

    def _reset(self) -> None:
        self._rules.forget()
        self._states, self._numbers = [NO_PIECE], {NO_PIECE: START_STATE}
        self._table = np.full((1 << self._table_bits, 2), -1, np.int64)

    def trim(self) -> None:
        """Clear the cache if it exceeds ``max_states``, invalidating existing state ids."""
        if len(self._states) > self._max_states:
            self._reset()

    def input_for(self, text: str) -> str:
        """Replace each special token with a sentinel and normalise the text between them."""
        return SPECIAL.join(map(self._rules.composed, self._specials.split(text)))

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of code points from its entry state. Return exit states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for code_points in np.ascontiguousarray(chunks.T):
            keys = states << _CODE_POINT_BITS | code_points
            entries = self._table.take(self._slots(keys), axis=0)
            transitions = entries[:, 1]
            cache_misses = np.flatnonzero(entries[:, 0] != keys)
            if len(cache_misses):
                transitions[cache_misses] = self._compile(keys[cache_misses])
            states = transitions >> _COUNT_BITS
            counts += transitions & (1 << _COUNT_BITS) - 1
        return states, counts

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._table_bits).view(
            np.int64
        )

    def _compile(self, keys: np.ndarray) -> np.ndarray:
        keys, inverse = np.unique(keys, return_inverse=True)
        transitions = []
        for key in keys.tolist():
            state_id, code_point = divmod(key, 1 << _CODE_POINT_BITS)
            state, emitted = self._rules.step(self._states[state_id], chr(code_point))
            state_id = self._numbers.setdefault(state, len(self._states))
            if state_id == len(self._states):
                self._states.append(state)
            transitions.append(state_id << _COUNT_BITS | emitted)
        entries = np.column_stack([keys, transitions])
        self._table[self._slots(keys)] = entries
        return entries[inverse, 1]
