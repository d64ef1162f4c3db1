"""Toxicity scoring for deobfuscated text (see ``deobfuscation``).

Each word and stem has a weight of evidence (WoE): how much more often it occurs in toxic than in non-toxic texts. A
logistic regression maps a text's top few weights and its length to a probability. Using the top weights rather than
their sum prevents many benign words from diluting a few offensive ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, make_valid_utf8, xxhash64

from martwright.llm.arrays import (
    to_list_array,
    distinct_in_groups,
    hash_ranges,
    iter_chunks,
)
from martwright.llm.corpus import deduplicate_by_id, select_id_and_text
from martwright.llm.deobfuscation import CharacterModel
from martwright.llm.words import Words, byte_class

LETTER_BYTES = byte_class(rb"[a-z\x80-\xFF]")
STEM_BYTES = 5
# Pseudocount added to every term, split by the class prior, to shrink the weights of rare terms.
SMOOTHING_PSEUDOCOUNT = 6
# Zero-based ranks of the term weights used as regression features, in descending order of weight.
RANKS = [0, 1, 2, 4, 8]
PENALTY = 0.05
TOLERANCE = 1e-9
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: hashes of positively weighted terms, their weights, and the regression coefficients."""

    characters: CharacterModel
    terms: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        terms, offsets = _extract_terms(self.characters.restore(texts))
        term_indices = (
            pc.index_in(terms, pa.array(self.terms))
            .fill_null(len(self.terms))
            .to_numpy()
        )
        features = _build_features(np.append(self.weights, 0)[term_indices], offsets)
        return _sigmoid(features @ self.coefficients) * (features[:, 0] > 0)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Train the character model on all texts, and the classifier on ``labels`` (``doc_id``, ``toxic``).

    The classifier is fitted on the driver, using all terms of at most ``max_examples`` labelled documents,
    deduplicated with ``deduplicate_by_id`` and sampled by id hash. Null labels are ignored, conflicting labels resolve
    to toxic, and texts with the same terms and label count once. If there are no toxic examples, all texts score 0.
    """
    character_model = CharacterModel.learn(_sanitize_texts(docs))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            terms = to_list_array(
                *_extract_terms(character_model.restore(chunk["text"]))
            )
            yield pa.record_batch({"toxic": chunk["toxic"], "terms": terms})

    texts = _sanitize_texts(deduplicate_by_id(docs))
    doc_labels = (
        labels.dropna(subset="toxic")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    sample = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = texts.join(broadcast(sample), "doc_id").mapInArrow(
        tokenize_batches, "toxic boolean, terms array<long>"
    )
    return ToxicityModel(character_model, *_fit(examples.distinct().toArrow()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is toxic, for each input row.

    The score depends only on the text. Null and empty texts score 0, as do texts with no positively weighted term.
    Ids are passed through and may be null or duplicated.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": model.score(chunk["text"])}
            )

    return _sanitize_texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def _sanitize_texts(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn("text", make_valid_utf8("text"))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word and stem hashes of each deobfuscated text, and the per-text offsets."""
    words = Words.of(texts, LETTER_BYTES)
    stems = hash_ranges(
        words.data, words.starts, np.minimum(words.ends - words.starts, STEM_BYTES)
    )
    return distinct_in_groups(
        np.stack([words.hashes(), stems], axis=1).view(np.int64).ravel(),
        2 * words.bounds,
    )


def _build_features(weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one feature row per text: its weights at ``RANKS`` clipped at 0, its log term count, and an intercept."""
    top_weights = np.zeros((len(offsets) - 1, RANKS[-1] + 1))
    for row, (start, end) in zip(top_weights, pairwise(offsets.tolist())):
        row[: end - start] = np.sort(weights[start:end])[: -len(row) - 1 : -1]
    return np.column_stack(
        [
            top_weights[:, RANKS].clip(0),
            np.log1p(np.diff(offsets)),
            np.ones(len(top_weights)),
        ]
    )


def _fit(examples: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the term weights and the regression, which trains on leave-one-out weights to avoid target leakage."""
    term_lists = examples["terms"].combine_chunks()
    labels = examples["toxic"].to_numpy()
    terms, term_indices = np.unique(
        term_lists.flatten().to_numpy(), return_inverse=True
    )
    is_toxic = np.repeat(labels, term_lists.value_lengths())
    toxic_counts = np.bincount(term_indices, is_toxic)
    benign_counts = np.bincount(term_indices, ~is_toxic)
    prior = (labels.sum() + 1) / (len(labels) + 2)

    def compute_woe(toxic: np.ndarray, benign: np.ndarray) -> np.ndarray:
        return np.log1p(toxic / (SMOOTHING_PSEUDOCOUNT * prior)) - np.log1p(
            benign / (SMOOTHING_PSEUDOCOUNT * (1 - prior))
        )

    loo_weights = compute_woe(
        toxic_counts[term_indices] - is_toxic, benign_counts[term_indices] - ~is_toxic
    )
    coefficients = _fit_logistic_regression(
        _build_features(loo_weights, term_lists.offsets.to_numpy()), labels
    )
    weights = compute_woe(toxic_counts, benign_counts)
    return terms[weights > 0], weights[weights > 0], coefficients


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps, centring all features except the intercept."""
    means = np.append(features[:, :-1].sum(axis=0) / max(len(features), 1), 0)
    features = features - means
    coefficients = np.zeros(len(means))
    for _ in range(MAX_ITERATIONS):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(
            hessian, features.T @ (labels - probabilities) - PENALTY * coefficients
        )
        coefficients += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < TOLERANCE:
            return np.append(coefficients[:-1], coefficients[-1] - means @ coefficients)
    raise ArithmeticError(
        f"The regression did not converge in {MAX_ITERATIONS} iterations"
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
