"""Exact token counting with a compiled transducer, without materialising the tokens.

Texts are split into fixed-width chunks that are processed in parallel. A chunk's *state map* maps
each entry state to an exit state and the number of tokens emitted. Composition of these maps is
associative, so a parallel prefix scan gives the cumulative count after each chunk.
"""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from matchlake.llm.tasks import per_text, init_per_worker
from matchlake.llm.tokenizer_rules import PAST_END, get_tokenizer_rules
from matchlake.llm.transducer import START_STATE, Transducer

_CHUNK_WIDTH = 256

# Number of preceding symbols read to predict a chunk's entry state.
_LOOKBACK_LENGTH = 24

# Maximum entry states inferred from the previous chunk alone before computing the actual one.
_SPECULATIVE_ENTRY_STATES = 3


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per row, in one pass with no shuffle.

    ``tokenizer_path`` must be a ``tokenizers`` file for a byte-level BPE, either plain or
    lowercasing with an end-of-word suffix; other types raise ``ValueError``. Counts match that
    library's, with no tokens added and no truncation. A special token string counts as one token.

    Null or empty texts have 0 bytes and 0 tokens, and long texts are counted in full. Rows are
    independent: null ids and duplicate rows are preserved, and empty input gives empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Fail fast on an unsupported tokenizer, before any task starts.
    get_tokenizer_rules(tokenizer_json)
    transducer = init_per_worker(docs.sparkSession, Transducer, tokenizer_json)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scan_counts(transducer.value, texts.to_pylist()))

    return docs.select(
        col("doc_id").cast("bigint"),
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        per_text(count_batch, "bigint").alias("n_tokens"),
    )


def scan_counts(
    transducer: Transducer, texts: list[str], width: int = _CHUNK_WIDTH
) -> np.ndarray:
    """Count the tokens in each text. Padding in a text's last chunk resets to the start state."""
    transducer.trim()
    texts = [transducer.input_for(text) for text in texts]
    chunk_counts = [len(text) // width + 1 for text in texts]
    padded = "".join(
        text.ljust(n * width, PAST_END) for text, n in zip(texts, chunk_counts)
    )
    chunks = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), "<u4").reshape(
        -1, width
    )
    cumulative_tokens = _compose_prefixes(*_build_state_maps(transducer, chunks))
    return np.diff(cumulative_tokens[np.cumsum(chunk_counts) - 1], prepend=0)


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next chunk's entry index and the token count for each chunk and entry state.

    A map only needs to cover the previous chunk's possible exit states. Each chunk starts with one
    predicted entry state and adds any exit state of its predecessor that it lacks. Typical text
    converges immediately. Maps still incomplete after a few iterations get the actual entry state.
    """
    predicted = np.full(len(chunks), START_STATE, np.int64)
    predicted[1:] = transducer.run(predicted[1:], chunks[:-1, -_LOOKBACK_LENGTH:])[0]
    entries, exits, counts = [], [], []
    pending = predicted
    while (active := np.flatnonzero(pending >= 0)).size:
        exit_states = np.full(len(chunks), -1, np.int64)
        emitted = np.zeros(len(chunks), np.int64)
        exit_states[active], emitted[active] = transducer.run(
            pending[active], chunks[active]
        )
        entries.append(pending)
        exits.append(exit_states)
        counts.append(emitted)
        if len(entries) > _SPECULATIVE_ENTRY_STATES:
            break
        prev_exits = np.concatenate([[-1], exit_states[:-1]])
        pending = np.where((prev_exits == entries).any(axis=0), -1, prev_exits)
        if len(entries) == _SPECULATIVE_ENTRY_STATES and (pending >= 0).any():
            pending = _find_missing_entry_states(transducer, chunks, entries, exits)
    next_entries = np.roll(np.column_stack(entries), -1, axis=0)
    transitions = [(state[:, None] == next_entries).argmax(axis=1) for state in exits]
    return np.column_stack(transitions), np.column_stack(counts)


def _find_missing_entry_states(
    transducer: Transducer,
    chunks: np.ndarray,
    entries: list[np.ndarray],
    exits: list[np.ndarray],
) -> np.ndarray:
    """Return each chunk's actual entry state, or -1 if its state map already covers it.

    Within a long repetition, such as a line of dashes, the state depends on where the repetition
    began, so lookback cannot predict it. Such chunks also repeat, so their results are memoised.
    """

    @cache
    def get_exit_state(state: int, chunk: bytes) -> int:
        return transducer.run(
            np.array([state]), np.frombuffer(chunk, chunks.dtype)[None]
        )[0].item()

    missing, state = np.full(len(chunks), -1, np.int64), START_STATE
    state_maps = zip(np.column_stack(entries).tolist(), np.column_stack(exits).tolist())
    for i, (entry_states, exit_states) in enumerate(state_maps):
        if state in entry_states:
            state = exit_states[entry_states.index(state)]
        else:
            missing[i], state = state, get_exit_state(state, chunks[i].tobytes())
    return missing


def _compose_prefixes(transitions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk. Each scan step doubles a map's span."""
    span = 1
    while span < len(counts):
        entry_idx = transitions[:-span]
        counts[span:] = counts[:-span] + np.take_along_axis(
            counts[span:], entry_idx, axis=1
        )
        transitions[span:] = np.take_along_axis(transitions[span:], entry_idx, axis=1)
        span *= 2
    return counts[:, 0]
