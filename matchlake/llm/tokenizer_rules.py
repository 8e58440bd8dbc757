"""The transition function of a BPE tokenizer: pre-tokenisation and merges in one state machine.

A state is a string: the kind of the current piece (pre-token), then its trailing bytes whose tokens
can still change. Consuming a character returns the next state and the number of tokens finalised.
"""

import json
import unicodedata
from itertools import accumulate

from tokenizers import Tokenizer, normalizers
from tokenizers.pre_tokenizers import ByteLevel

# Sentinels for a special token and end-of-text padding. Surrogates never occur in valid text.
SPECIAL, PAST_END = "\ud800", "\ud801"

# Piece (pre-token) kinds.
NO_PIECE, _LETTERS, _DIGITS, _SIGNS, _CONTRACTION, _SPACES = " a0!'_"

# The supported pre-tokenisation rules, as they appear in a tokenizer file.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PIECES = "|".join([*_CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# The representation of a space in a byte-level vocabulary.
_SPACE_BYTE = "Ġ"

_NO_MERGE = 1 << 30

Transition = tuple[str, int]


class TokenizerRules:
    """Base rules for all supported tokenizers: single-kind pieces, contractions and byte BPE."""

    # Piece kinds that extend over consecutive characters of the same kind.
    _RUNS: str

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(self._tokenizer.to_str())["model"]
        self._word_end = model["end_of_word_suffix"] or ""
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        tokens = {token.removesuffix(self._word_end) for token in model["vocab"]}
        self._token_starts = {
            token[: end + 1] for token in tokens for end in range(len(token))
        }
        self.forget()

    def forget(self) -> None:
        self._characters: dict[str, list[tuple[str, str]]] = {}
        self._boundaries: dict[str, int] = {}

    def composed(self, text: str) -> str:
        """Apply the normalisation steps that span multiple characters."""
        return text

    def step(self, state: str, character: str) -> Transition:
        """Consume a character and return the next state and the number of tokens finalised."""
        if character in (SPECIAL, PAST_END):
            return NO_PIECE, self._read(state, NO_PIECE, "")[1] + (character == SPECIAL)
        if character not in self._characters:
            normalizer = self._tokenizer.normalizer
            normalized = (
                normalizer.normalize_str(character) if normalizer else character
            )
            self._characters[character] = [self._classify(part) for part in normalized]
        total = 0
        for kind, char_bytes in self._characters[character]:
            state, emitted = self._read(state, kind, char_bytes)
            total += emitted
        return state, total

    def _classify(self, character: str) -> tuple[str, str]:
        """Return a character's kind and bytes, using the library to match its Unicode version."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        pieces = pre_tokenize(character)
        if not pieces:
            return NO_PIECE, ""
        matching_kinds = (
            kind for kind in self._RUNS if len(pre_tokenize(kind + character)) == 1
        )
        return (
            next(matching_kinds, _SPACES if _DIGITS in self._RUNS else _DIGITS),
            pieces[0][0],
        )

    def _read(self, state: str, kind: str, char_bytes: str) -> Transition:
        current_kind, pending = state[0], state[1:]
        if current_kind == _CONTRACTION:
            return self._after_apostrophe(pending, kind, char_bytes)
        if current_kind == kind and kind in self._RUNS:
            return self._settle(kind, pending + char_bytes)
        next_kind = _CONTRACTION if char_bytes == "'" else kind
        return next_kind + char_bytes, self._count_to_end(pending)

    def _after_apostrophe(self, pending: str, kind: str, char_bytes: str) -> Transition:
        candidate = pending + char_bytes
        if candidate in _CONTRACTIONS:
            return NO_PIECE, self._count_to_end(candidate)
        if char_bytes and any(
            contraction.startswith(candidate) for contraction in _CONTRACTIONS
        ):
            return _CONTRACTION + candidate, 0
        if pending == "'":
            return self._read(_SIGNS + pending, kind, char_bytes)
        state, emitted = self._read(_LETTERS + pending[1:], kind, char_bytes)
        return state, self._count_to_end("'") + emitted

    def _settle(self, kind: str, pending: str) -> Transition:
        """Emit the leading tokens that no continuation of the piece can change.

        The token containing the last byte starts at some split point, and BPE encodes the text
        before a token boundary independently of what follows. A boundary shared by all possible
        split points is therefore final.
        """
        shared_bits = -1
        for split_idx in range(len(pending)):
            if pending[split_idx:] in self._token_starts:
                shared_bits &= self._boundary_bits(pending[:split_idx])
                if shared_bits == 1:
                    break
        return (
            kind + pending[shared_bits.bit_length() - 1 :],
            shared_bits.bit_count() - 1,
        )

    def _boundary_bits(self, text: str) -> int:
        bits = self._boundaries.get(text)
        if bits is None:
            ends = accumulate(map(len, self._merge(list(text))), initial=0)
            bits = self._boundaries[text] = sum(1 << end for end in ends)
        return bits

    def _count_to_end(self, pending: str) -> int:
        return (
            len(self._merge([*pending[:-1], pending[-1] + self._word_end]))
            if pending
            else 0
        )

    def _merge(self, parts: list[str]) -> list[str]:
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((parts[i - 1], parts[i]), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((parts[i], parts[i + 1]), _NO_MERGE)
        return parts


class _WordRules(TokenizerRules):
    """Rules that lowercase, drop whitespace, isolate each digit and add an end-of-word suffix."""

    _RUNS = _LETTERS + _SIGNS

    @staticmethod
    def fits(spec: dict) -> bool:
        pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        return bool(
            spec["model"].get("end_of_word_suffix")
            and (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
            and pre_tokenizers[0]["pattern"] == {"Regex": _WORD_PIECES}
            and not (
                pre_tokenizers[1]["use_regex"] or pre_tokenizers[1]["add_prefix_space"]
            )
        )

    def composed(self, text: str) -> str:
        is_nfc = unicodedata.is_normalized("NFC", text)
        return text if is_nfc else normalizers.NFC().normalize_str(text)


class _ByteRules(TokenizerRules):
    """Rules that preserve every byte and attach a space to the following piece.

    The last character of a whitespace run is split off if more text follows. The state therefore
    separates it from the rest of the run with a literal space, which never represents a byte.
    """

    _RUNS = _LETTERS + _DIGITS + _SIGNS

    @staticmethod
    def fits(spec: dict) -> bool:
        pre_tokenizer = spec["pre_tokenizer"] or {}
        return (
            not (spec["normalizer"] or spec["model"].get("end_of_word_suffix"))
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )

    def _read(self, state: str, kind: str, char_bytes: str) -> Transition:
        if state[0] != _SPACES:
            return super()._read(state, kind, char_bytes)
        run, _, last_char = state[1:].rpartition(" ")
        if kind == NO_PIECE:
            return NO_PIECE, self._count_to_end(run + last_char)
        if kind == _SPACES:
            state, emitted = self._settle(_SPACES, run + last_char)
            return f"{state} {char_bytes}", emitted
        if last_char == _SPACE_BYTE:
            return kind + last_char + char_bytes, self._count_to_end(run)
        state, emitted = super()._read(_SPACES + last_char, kind, char_bytes)
        return state, self._count_to_end(run) + emitted


def get_tokenizer_rules(tokenizer_json: str) -> type[TokenizerRules]:
    """Return the rules class for a tokenizer definition, or raise ``ValueError`` if unsupported."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_plain_bpe = (
        model["type"] == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(token[flag] for token in spec["added_tokens"] for flag in flags)
    )
    for rules_cls in (_WordRules, _ByteRules):
        if is_plain_bpe and rules_cls.fits(spec):
            return rules_cls
    raise ValueError(
        "Only a byte BPE can be compiled: plain, or lower-casing with word-end marks."
    )
