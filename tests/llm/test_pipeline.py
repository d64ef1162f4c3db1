from __future__ import annotations

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    replace_words,
    generate_prose,
    table,
)

QUESTION = generate_prose(999, 40)


def write_inputs(spark, folder, docs) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = [
        (doc_id, generate_prose(doc_id, 200, 50), "en", "src1") for doc_id in range(50)
    ]
    # A near-duplicate, a benchmark-contaminated text, and deliberately corrupted text.
    bad_texts = [
        replace_words(clean_rows[0][1], 1, 1),
        f"{generate_prose(60, 100)} {QUESTION}",
        generate_prose(61, 100).replace(" ", "$$$ "),
        *EDGE_CASE_TEXTS,
    ]
    docs = table(
        spark,
        [
            *clean_rows,
            clean_rows[1],
            *((100 + i, text, None, None) for i, text in enumerate(bad_texts)),
        ],
    )
    folder = write_inputs(spark, tmp_path, docs)
    input_dtypes = docs.dtypes
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
        assert docs.dtypes == input_dtypes
    assert ids_by_stage["quality"] == [*range(50), 100, 101]
    assert ids_by_stage["near_duplicates"] == [*range(50), 101]
    assert ids_by_stage["decontamination"] == [*range(50)]
    assert len(set(ids_by_stage["mixing"])) == 40
    # Force the end-to-end run to use the join strategy for corpora with too many IDs to broadcast.
    monkeypatch.setattr("martwright.llm.corpus.MAX_BROADCAST_IDS", 0)
    assert [
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).orderBy("start").collect()
    ] == ids_by_stage["mixing"]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, corpus(spark, []))
    )
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
