"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

from __future__ import annotations

import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.llm.queries import toxicity_scores
from martwright.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_prose,
    table,
)

INSULTS = ["idiot", "loser", "stupid", "worthless", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "!diot": "idiot",
    "1o$3r": "loser",
    "worthle$$": "worthless",
    "S T U P I D": "stupid",
    "l 0 s 3 r": "loser",
    "i.d.i.o.t": "idiot",
    "st*pid": "stupid",
    "stuuuuupiddd": "stupid",
    "fooooool": "fool",
    "f000l": "fool",
    "id\u200biot": "idiot",
}


def make_labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    texts = [
        f"{generate_prose(doc_id, 30)} {INSULTS[doc_id % 5] * toxic} {generate_prose(doc_id + 999, 30)}"
        for doc_id, toxic in labels
    ]
    return train_toxicity(
        corpus(spark, texts),
        make_labels(spark, [*labels, (1, None), (None, 1), (9999, 1)]),
    )


@pytest.mark.parametrize(("disguise", "word"), OBFUSCATIONS.items())
def test_obfuscated_word_is_normalized_and_scored_as_toxic(model, disguise, word):
    texts = pa.array([f"kalo miren {disguise} tusha"])
    assert model.characters.restore(texts)[0].as_py().split() == [
        "kalo",
        "miren",
        word,
        "tusha",
    ]
    assert model.score(texts)[0] > 0.9


def test_plain_text_is_only_lowercased(model):
    text = f"{generate_prose(1000, 200, 30)}\nIn 1999, it cost 25 or so!"
    assert model.characters.restore(pa.array([text, ""])).to_pylist() == [
        text.lower(),
        "",
    ]


def test_scores_edge_case_rows(spark, model):
    long_text = generate_prose(1000, 50_000)
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_toxicity(
                corpus(
                    spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} $tupid l0ser"]
                ),
                model,
            )
        )
    ]
    assert all(0 <= score < 0.1 for score in scores[:-1]) and 0.9 < scores[-1] <= 1
    duplicates_df = score_toxicity(
        table(spark, [(doc_id, "fool", None, None) for doc_id in (1, 1, None)]), model
    )
    assert [row.score > 0.9 for row in duplicates_df.collect()] == [True] * 3
    assert score_toxicity(corpus(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "texts", [[], ["fool", None]], ids=["no documents", "no labels"]
)
def test_model_without_training_data_predicts_non_toxic(spark, texts):
    untrained_model = train_toxicity(corpus(spark, texts), make_labels(spark, []))
    assert untrained_model.score(pa.array(["f00l", ""])).max() < 0.01


def test_held_out_accuracy(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    predictions = {row.doc_id: row for row in toxicity_scores(spark, folder).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    pairs = [
        (label["toxic"], predictions[label["doc_id"]].predicted)
        for label in labels
        if predictions[label["doc_id"]].held_out
    ]
    true_positives, false_negatives, false_positives = (
        pairs.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    # About 5% of the texts labelled toxic contain no offensive word, which limits recall.
    assert (
        true_positives > 0.88 * (true_positives + false_negatives)
        and false_positives < 0.02 * true_positives
    )
