"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's sample text. Fewer
phrases mean lower cross-entropy against that language. A suffix automaton of the sample finds each
longest match in one transition per byte, and each task vectorizes parsing across many texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from visitmart.llm.batches import batches_to_rows, rows_to_table, values_of

UNDETERMINED = "und"

# One language's model: (sample length, byte-to-column lookup, transition table).
Automaton = tuple[int, np.ndarray, np.ndarray]

# Texts are split into lanes that are parsed in parallel. Each warms up on the previous lane's tail.
_LANE_BYTES = 256
_WARMUP_BYTES = 64
_TEXT_BATCH_SIZE = 512

_MAX_MODEL_BYTES = 2**30

# Map ASCII digits, punctuation and control characters to spaces; they carry no language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Transition table columns for zero padding in a text's last lane, and for bytes not in the sample.
_FILLER, _UNSEEN = 0, 1

_AUTOMATON_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "states": pa.int64(),
        "length": pa.int64(),
        "columns": pa.binary(),
        "table": pa.binary(),
    }
)


def has_letter(text_col: str) -> Column:
    return coalesce(col(text_col).rlike(r"\p{L}"), lit(False))


def normalize_text(text: str) -> bytes:
    """Return the text's lowercased words as UTF-8, separated and surrounded by single spaces."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )


def _build_suffix_automaton(symbols: Iterable[int]) -> list[dict[int, int]]:
    """Return each state's transitions. Paths from state 0 are exactly the input's substrings."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions


def compile_sample(sample: bytes) -> Automaton:
    """Compile the sample's suffix automaton into a table where a mismatch starts a new phrase.

    The table begins with one extra state per column, meaning "a phrase has just started with this
    byte", so the phrase count equals the number of visits to these states.
    """
    byte_values = np.frombuffer(sample, np.uint8)
    alphabet = np.unique(byte_values)
    width = len(alphabet) + 2
    byte_to_column = np.full(256, _UNSEEN, np.uint8)
    byte_to_column[0] = _FILLER
    byte_to_column[alphabet] = np.arange(2, width)

    transitions = _build_suffix_automaton(byte_to_column[byte_values].tolist())
    num_states = width + len(transitions)
    table = np.tile(
        np.arange(width, dtype=np.min_scalar_type(num_states)), (num_states, 1)
    )
    for state, targets in enumerate(transitions, width):
        for column, target in targets.items():
            table[state, column] = width + target
    for column, target in transitions[0].items():
        table[column] = table[width + target]
    return len(sample), byte_to_column, table


def count_phrases(texts: list[bytes], automata: Iterable[Automaton]) -> np.ndarray:
    """Return the phrase count of each normalized text (rows) in each language (columns)."""
    lane_counts = np.array([math.ceil(len(text) / _LANE_BYTES) for text in texts])
    padded = b"".join(
        text.ljust(n * _LANE_BYTES, b"\0") for text, n in zip(texts, lane_counts)
    )
    byte_matrix = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
    first_lanes = lane_counts.cumsum() - lane_counts
    is_continuation = np.ones(byte_matrix.shape[1], bool)
    is_continuation[first_lanes] = False
    phrase_counts = [
        _count_lane_phrases(byte_matrix, is_continuation, automaton)
        for automaton in automata
    ]
    return np.add.reduceat(np.array(phrase_counts, np.int64).T, first_lanes)


def _count_lane_phrases(
    byte_matrix: np.ndarray, is_continuation: np.ndarray, automaton: Automaton
) -> np.ndarray:
    """Count the phrases that start in each lane, exactly as a sequential parse would.

    Greedy parses converge quickly from any starting point, so the warm-up almost always ends in the
    previous lane's final state. Lanes where it does not are reparsed.
    """

    def shift_states(states: np.ndarray) -> np.ndarray:
        return np.where(is_continuation, np.roll(states, 1), _FILLER)

    initial_states = np.full(len(is_continuation), _FILLER)
    start_states = shift_states(
        _parse_lanes(byte_matrix[-_WARMUP_BYTES:], initial_states, automaton)[1]
    )
    counts, end_states = _parse_lanes(byte_matrix, start_states, automaton)
    for lane in np.flatnonzero(start_states != shift_states(end_states)):
        while (
            lane < len(is_continuation)
            and is_continuation[lane]
            and start_states[lane] != end_states[lane - 1]
        ):
            start_states[lane] = end_states[lane - 1]
            counts[lane], end_states[lane] = _parse_single_lane(
                byte_matrix[:, lane], start_states.item(lane), automaton
            )
            lane += 1
    return counts


def _parse_lanes(
    byte_matrix: np.ndarray, states: np.ndarray, automaton: Automaton
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's count of new phrases and its final state.

    ``byte_matrix[i]`` holds the i-th byte of every lane.
    """
    _, byte_to_column, table = automaton
    width = np.intp(table.shape[1])
    phrase_counts = np.zeros(byte_matrix.shape[1], np.int16)
    for byte_values in byte_matrix:
        states = table.take(states * width + byte_to_column.take(byte_values))
        phrase_counts += (states < table.shape[1]) & (states != _FILLER)
    return phrase_counts, states


def _parse_single_lane(
    byte_values: np.ndarray, state: int, automaton: Automaton
) -> tuple[int, int]:
    """Parse one lane like ``_parse_lanes``, but without the overhead of array operations."""
    _, byte_to_column, table = automaton
    phrase_count, width = 0, table.shape[1]
    for column in byte_to_column[byte_values].tolist():
        state = table.item(state, column)
        phrase_count += _FILLER < state < width
    return phrase_count, state


def _sample_text(texts: list[bytes], sample_bytes: int) -> bytes:
    """Sample equally from the middle of each text, reallocating unused budget to longer texts."""
    sample = bytearray()
    for i, text in enumerate(sorted(texts, key=lambda text: (len(text), text))):
        slice_length = min(len(text), (sample_bytes - len(sample)) // (len(texts) - i))
        start = (len(text) - slice_length) // 2
        sample += text[start : start + slice_length]
    return bytes(sample)


def train_language_model(
    docs_df: DataFrame,
    sample_texts: int = 256,
    sample_bytes: int = 32_000,
    seed: int = 0,
) -> dict[str, Automaton]:
    """Train one automaton per ``lang`` value on ``sample_bytes`` of its ``text``.

    The sample comes from about ``sample_texts`` distinct texts, selected by a seeded hash. Rows
    with a null language or no letters are ignored, and duplicates count once. Raises ``ValueError``
    if there are so many languages that the model could exceed 1 GiB.
    """
    labelled_df = docs_df.where(col("lang").isNotNull() & has_letter("text")).select(
        "lang", "text", pmod(xxhash64(lit(seed), "text"), lit(2**53)).alias("draw")
    )
    # Size estimate: two states per sample byte, each with about 64 two-byte transitions.
    max_languages = _MAX_MODEL_BYTES // (sample_bytes * 256)
    hash_cutoff = greatest(
        lit(2.0**53) * sample_texts / approx_count_distinct("draw"), F.min("draw")
    )
    cutoffs = (
        labelled_df.groupBy("lang")
        .agg(hash_cutoff.alias("highest"))
        .limit(max_languages + 1)
        .toArrow()
    )
    if cutoffs.num_rows > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need a smaller sample_bytes"
        )

    def compile_language(group: pa.Table) -> pa.Table:
        texts = [normalize_text(text) for text in values_of(group["text"])]
        length, byte_to_column, table = compile_sample(
            _sample_text(texts, sample_bytes)
        )
        row = (
            group["lang"][0].as_py(),
            len(table),
            length,
            byte_to_column.tobytes(),
            table.tobytes(),
        )
        return rows_to_table([row], _AUTOMATON_SCHEMA)

    automata_df = (
        labelled_df.join(
            broadcast(docs_df.sparkSession.createDataFrame(cutoffs)), "lang"
        )
        .where("draw <= highest")
        .select("lang", "text")
        .distinct()
        .groupBy("lang")
        .applyInArrow(compile_language, from_arrow_schema(_AUTOMATON_SCHEMA))
    )
    return {
        lang: (
            length,
            np.frombuffer(byte_to_column, np.uint8),
            np.frombuffer(table, np.min_scalar_type(num_states)).reshape(
                num_states, -1
            ),
        )
        for lang, num_states, length, byte_to_column, table in sorted(
            batches_to_rows(automata_df.toArrow().to_batches())
        )
    }


def _predict_languages(
    texts: Iterable[str], model: Mapping[str, Automaton]
) -> Iterable[tuple]:
    normalized = [normalize_text(text) for text in texts]
    phrase_counts = count_phrases(normalized, model.values())
    # A longer sample gives longer matches, but encoding an offset into it takes more bits.
    offset_bits = np.log2([length + 1 for length, _, _ in model.values()])
    costs = phrase_counts * offset_bits / offset_bits.mean()
    probabilities = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
    best_indices = costs.argmin(axis=1)
    match_ratios = 1 - phrase_counts[np.arange(len(normalized)), best_indices] / [
        len(text) for text in normalized
    ]
    languages = list(model)
    return zip(
        (languages[idx] for idx in best_indices),
        (probabilities * match_ratios).tolist(),
    )


def _prediction_column(docs_df: DataFrame, model: Mapping[str, Automaton]) -> Column:
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(dict(model))
    result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = (
            prediction
            for chunk in batched(values_of(texts.drop_null()), _TEXT_BATCH_SIZE)
            for prediction in _predict_languages(chunk, broadcast_model.value)
        )
        valid_mask = values_of(texts.is_valid())
        return pa.array(
            [
                next(predictions) if valid else (UNDETERMINED, 0.0)
                for valid in valid_mask
            ],
            result_type,
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    predict_udf = predict_batch.asNondeterministic()
    return predict_udf(when(has_letter("text") & lit(bool(model)), col("text")))


def identify_language(docs_df: DataFrame, model: Mapping[str, Automaton]) -> DataFrame:
    """Add ``lang_pred``, the lowest-cost language for the whole ``text``, and its ``score``.

    The score is the fraction of bytes that extend a phrase in that language, times the language's
    probability (a softmax over negative phrase costs). It is therefore low both when no language
    matches and when several do. Ties are broken by language name.

    Null texts, texts without letters, and all texts under an empty model get ``und`` and 0.
    Duplicate rows are preserved. Existing ``lang_pred`` and ``score`` columns are replaced, and all
    other columns are kept.
    """
    predictions_df = docs_df.select(
        struct("*").dropFields("lang_pred", "score").alias("row"),
        _prediction_column(docs_df, model).alias("verdict"),
    )
    return predictions_df.select("row.*", "verdict.*")


def filter_by_language_score(
    docs_df: DataFrame, model: Mapping[str, Automaton], min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose text contains a letter and has a language score of at least ``min_score``.

    Rows are unchanged. An empty model cannot score texts, so it drops only those without letters.
    """
    valid_df = docs_df.where(has_letter("text"))
    return (
        valid_df.where(_prediction_column(docs_df, model)["score"] >= min_score)
        if model
        else valid_df
    )
