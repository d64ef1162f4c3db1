from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import token_files, tokenizing
from martwright.llm.patched_blocks import (
    BLOCK_SIZE,
    HEADER_DTYPE,
    decode_blocks,
    encode_blocks,
)
from martwright.llm.queries import TOKENIZER_FILE, stored_tokens
from martwright.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from martwright.llm.tokenizing import BatchEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_prose,
    table,
)

VOCABULARY = Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
TOKENIZER = Tokenizer.from_file(str(VOCABULARY))


def stored_form(text: str | None) -> bytes:
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, 2**32 - 1) | st.just(2**32 - 1),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 20),
    st.sampled_from([1, 50, 90, 100]),
)
def test_blocks_round_trip_and_decode_independently(values, repeats, percentile):
    values = np.repeat(values, repeats)
    data, offsets = encode_blocks(values, percentile)
    assert decode_blocks(data, offsets)[: len(values)].tolist() == values.tolist()
    last_block = values[BLOCK_SIZE * (len(offsets) - 1) :]
    assert (
        decode_blocks(data, offsets[-1:])[: len(last_block)].tolist()
        == last_block.tolist()
    )


def test_outliers_are_patched_without_increasing_bit_width():
    values = 50_000 + np.arange(BLOCK_SIZE) % 8
    values[[3, 77]] = 60_000
    data, _ = encode_blocks(values, 90)
    assert data[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE).item() == (50_000, 3, 2, 2)
    assert len(data) == HEADER_DTYPE.itemsize + 3 * BLOCK_SIZE // 8 + 2 * 3


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_tokenization(name):
    tokenizer_json = VOCABULARY.with_name(name).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = BatchEncoder(tokenizer_json)
    fragments = [*"  \n\t\x1f\x85\u00a0\u2003\u3000.!'sé1😀", "the", "<|endoftext|>"]

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=30).map("".join), max_size=4
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


@pytest.mark.parametrize(("slots", "room"), [(3, 2**20), (2**10, 100)])
def test_cache_collisions_and_evictions_preserve_token_ids(monkeypatch, slots, room):
    monkeypatch.setattr(tokenizing, "SLOTS", slots)
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", room)
    encoder = BatchEncoder(VOCABULARY.read_text())
    for text in [
        generate_prose(1, 200),
        "",
        'say("it\'s")&&a$1%b*c#d',
        generate_prose(2, 200),
        generate_prose(1, 200),
    ]:
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_worker_reuses_encoder_across_tasks(spark, tmp_path, configure, monkeypatch):
    num_tasks = 8 * spark.sparkContext.defaultParallelism
    encoder_count = spark.sparkContext.accumulator(0)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_tasks),
        }
    )

    def create_counted_encoder(tokenizer_json):
        encoder_count.add(1)
        return BatchEncoder(tokenizer_json)

    monkeypatch.setattr(token_files, "BatchEncoder", create_counted_encoder)
    write_token_files(
        spark.range(num_tasks).selectExpr("id AS doc_id", "'a b' AS text"),
        str(tmp_path),
        str(VOCABULARY),
    )
    assert 0 < encoder_count.value <= num_tasks / 2
    assert [row.ids for row in read_token_files(spark, str(tmp_path)).collect()] == [
        stored_form("a b")
    ] * num_tasks


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "nameless"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 50_000), "end"]),
    ]
    write_token_files(
        table(spark, [(*row, None, None) for row in rows]),
        str(tmp_path),
        str(VOCABULARY),
    )
    expected = [stored_form(text) for _, text in rows]
    offsets = accumulate((len(ids) // 4 for ids in expected), initial=0)
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == [
        (doc_id, offset, len(ids) // 4, ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, expected)
    ]
    chunks = read_token_range(spark, str(tmp_path), 5, 1000).orderBy("start").collect()
    assert (
        len(chunks) > 1
        and b"".join(chunk.ids for chunk in chunks) == b"".join(expected)[20:4000]
    )


def test_empty_table_produces_empty_token_stream(spark, tmp_path):
    write_token_files(corpus(spark, []), str(tmp_path), str(VOCABULARY))
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_stored_tokens_report_matches_tokenizer_on_sample(
    spark, sample_folder, sample_texts
):
    expected = list(map(stored_form, sample_texts.values()))
    offsets = accumulate((len(ids) // 4 for ids in expected), initial=0)
    assert collect_sorted_by_id(stored_tokens(spark, sample_folder)) == [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc_id, offset, ids in zip(sample_texts, offsets, expected)
    ]
