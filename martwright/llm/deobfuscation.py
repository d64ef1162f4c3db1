"""Deobfuscate leetspeak, spaced-out letters and repeated characters with a noisy channel model.

Each character in a suspicious span has a few candidate decodings, each with the probability of being obfuscated that
way. The candidates form a lattice, and the Viterbi algorithm finds the most likely path under a character language
model. The model is trained on the non-suspicious text of the whole corpus, so it covers the corpus's languages.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    to_list_array,
    flatten_bytes,
    iter_chunks,
    enumerate_group_members,
)
from martwright.llm.corpus import select_id_and_text

# The alphabet has 32 symbols: 0 for word boundaries, a to z, and five buckets for non-ASCII bytes. The n-gram table
# therefore has 32 ** ORDER entries regardless of the corpus.
SYMBOLS, ORDER = 32, 4
BYTE_TO_SYMBOL = bytes(
    27 + byte % 5 if byte > 127 else string.ascii_lowercase.find(chr(byte)) + 1
    for byte in range(256)
)
BACKOFF_WEIGHT = 4

# Maps leetspeak digits and symbols to the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
}
# Channel model probabilities, as natural logarithms.
LOOKALIKE = -1.5
MASKED_VOWEL = -3.0
INSERTED_MARK = -2.0
INSERTED_SPACE = -0.5
DIGIT_AS_GAP = -4.0
DOUBLED = -2.0
DRAWN_OUT = -0.1
TRUE_TRIPLE = -3.0

_LOOKALIKE_PATTERN = f"[{re.escape(''.join(LOOKALIKES))}]"
_OBFUSCATED_WORD_PATTERN = (
    rf"{_LOOKALIKE_PATTERN}\pL|\pL[0-9@$+€]|\pL[.*_~-]+\pL|"
    + "|".join(3 * letter for letter in string.ascii_lowercase)
)
_SPACED_LETTERS_PATTERN = rf"(?:^|\s)(?:(?:\pL|{_LOOKALIKE_PATTERN}) ){{2,}}(?:\pL|{_LOOKALIKE_PATTERN})(?:\PL|$)"
OBFUSCATION_PATTERN = rf"{_SPACED_LETTERS_PATTERN}|\S*(?:{_OBFUSCATED_WORD_PATTERN})\S*"
_SINGLE_CHAR_GAP_PATTERN = re.compile(r"\s\S \S\W")
_SENTINEL = "\x00"


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram language model, stored as log probabilities and smoothed with lower-order n-grams."""

    log_probabilities: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> CharacterModel:
        """Train the model on all texts. Each task emits one table of partial n-gram counts."""
        partial_counts = (
            select_id_and_text(docs)
            .select("text")
            .mapInArrow(_count_ngrams, "gram long, seen long")
        )
        totals = (
            partial_counts.groupBy("gram").agg(F.sum("seen").alias("seen")).toArrow()
        )
        counts = np.zeros(SYMBOLS**ORDER)
        counts[totals["gram"].to_numpy()] = totals["seen"].to_numpy()
        probabilities = np.array(1 / SYMBOLS)
        for order in range(1, ORDER + 1):
            ngram_counts = counts.reshape(-1, *[SYMBOLS] * order).sum(axis=0)
            smoothed = ngram_counts + BACKOFF_WEIGHT * probabilities
            probabilities = smoothed / smoothed.sum(axis=-1, keepdims=True)
        return cls(np.log(probabilities).astype(np.float32).ravel())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode every suspicious span."""
        delimited = pc.replace_substring_regex(
            _normalise_texts(texts), OBFUSCATION_PATTERN, rf"{_SENTINEL}\0{_SENTINEL}"
        )
        parts = pc.split_pattern(delimited, _SENTINEL)
        offsets = parts.offsets.to_numpy()
        is_suspicious = pa.array(enumerate_group_members(np.diff(offsets))[1] % 2 == 1)
        spans = parts.values.filter(is_suspicious).dictionary_encode()
        decoded = pa.array(
            map(self.decode, spans.dictionary.to_pylist()), pa.string()
        ).take(spans.indices)
        return pc.binary_join(
            to_list_array(
                pc.replace_with_mask(parts.values, is_suspicious, decoded), offsets
            ),
            "",
        )

    def decode(self, span: str) -> str:
        """Return the most likely decoding. Each Viterbi state is the last three symbols and stores its best path."""
        log_probs = memoryview(self.log_probabilities)
        n_contexts = SYMBOLS ** (ORDER - 1)
        states = {0: (0.0, None)}
        for candidates in _build_lattice(f"{span}\n"):
            next_states = {}
            for candidate, channel_log_prob in candidates:
                symbols = candidate.encode().translate(BYTE_TO_SYMBOL)
                for context, (score, path) in states.items():
                    score += channel_log_prob
                    for symbol in symbols:
                        if symbol or context:
                            ngram = context * SYMBOLS + symbol
                            score += log_probs[ngram]
                            context = ngram % n_contexts if symbol else 0
                    if context not in next_states or score > next_states[context][0]:
                        next_states[context] = score, (path, candidate)
            states = next_states
        candidates, (path, _) = [], states[0][1]
        while path:
            path, candidate = path
            candidates.append(candidate)
        return re.sub(" +", " ", "".join(reversed(candidates)))


def _build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's candidate decodings (a letter, word boundary or deletion) with their log probabilities."""
    padded = f"  {span}  "
    for index, (prev_prev_char, prev_char, char) in enumerate(
        zip(padded, padded[1:], span)
    ):
        if char.isspace():
            yield (
                [(" ", 0.0), ("", INSERTED_SPACE)]
                if _SINGLE_CHAR_GAP_PATTERN.match(padded, index)
                else [(char, 0.0)]
            )
            continue
        if char.isalpha():
            candidates = [
                (char, TRUE_TRIPLE if prev_prev_char == prev_char == char else 0.0)
            ]
        else:
            candidates = [(" ", DIGIT_AS_GAP if char.isdigit() else 0.0)]
            candidates += [
                (letter, LOOKALIKE) for letter in LOOKALIKES.get(char, "")
            ] or [("", INSERTED_MARK)]
        if char == "*" and prev_char.isalpha():
            candidates += [(vowel, MASKED_VOWEL) for vowel in "aeiou"]
        if char == prev_char:
            candidates.append(("", DRAWN_OUT if prev_prev_char == char else DOUBLED))
        yield candidates


def _normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, strip invisible characters, and replace non-ASCII punctuation and symbols with spaces."""
    stripped = pc.replace_substring_regex(
        pc.utf8_lower(texts.cast(pa.string())), r"\p{Cf}", ""
    )
    return pc.replace_substring_regex(stripped, r"[^\x01-\x7F\pL\pM€]", " ")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count character n-grams in non-suspicious text. The context resets at each word boundary."""
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for chunk in iter_chunks(batches):
        clean_texts = pc.replace_substring_regex(
            _normalise_texts(chunk["text"]), OBFUSCATION_PATTERN, " "
        )
        data, _ = flatten_bytes(pc.binary_join_element_wise(clean_texts, "", " "))
        symbols = np.frombuffer(data.tobytes().translate(BYTE_TO_SYMBOL), np.uint8)
        ngrams = symbols.astype(np.int32)
        context_multipliers = (symbols[:-1] > 0) * np.uint8(SYMBOLS)
        for _ in range(ORDER - 1):
            ngrams[1:] = ngrams[:-1] * context_multipliers + symbols[1:]
        counts += np.bincount(ngrams, minlength=len(counts))
    ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": ngrams, "seen": counts[ngrams]})
