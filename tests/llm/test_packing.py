import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bagframe.llm import jobs, tokens
from bagframe.llm.packing import power_of_two_chunks, pack_documents
from tests.helpers import read_input
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    make_documents_with_edge_cases,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.default_tokenizer())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokens.Encoder(tokenizer.to_str())


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoder_matches_tokenizer(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        get_token_ids(tokenizer, text) for text in texts
    ]


@given(
    st.lists(
        st.none() | st.text() | st.text("aΣİ's 1.\t\n\x0b\x1c\xa0\u0301\u2003"),
        min_size=1,
    )
)
@settings(deadline=None)
def test_cached_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert encoder.cut == tokens.CUTS[0]
    assert_encoder_matches_tokenizer(encoder, tokenizer, texts)


def test_cache_eviction_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 0)
    for text in ("one two", "two three<|endoftext|>"):
        assert_encoder_matches_tokenizer(encoder, tokenizer, [text])


def test_whitespace_sensitive_tokenizer_encodes_unsplit_texts():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoder = tokens.Encoder(tokenizer.to_str())
    assert encoder.cut is None
    assert_encoder_matches_tokenizer(encoder, tokenizer, ["the  the\nthe", None])


def test_chunks_follow_binary_decomposition_of_length():
    doc_indices, lengths = power_of_two_chunks(np.array([1, 8, 21]), max_length=8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
    ]


def test_packing_is_lossless_and_independent_of_partitioning_on_edge_cases(
    spark, tokenizer
):
    rng = random.Random(10)
    documents = make_documents_with_edge_cases(
        [generate_text(rng, n_words) for n_words in (*range(1, 30), 20_000)]
    )
    packed, repacked = (
        pack_documents(
            make_documents_df(spark, documents).repartition(n_partitions),
            jobs.default_tokenizer(),
            end_id=7,
            max_length=64,
        )
        .orderBy("sequence_id")
        .collect()
        for n_partitions in (1, 3)
    )
    assert packed == repacked
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert [row.bucket for row in packed] == sorted(row.bucket for row in packed)
    assert all(
        len(row.ids) == 4 * row.length == 4 << row.bucket <= 4 * 64 for row in packed
    )
    token_counts = Counter(
        (row.doc_id, row.doc_tokens, *token)
        for row in packed
        for token in enumerate(np.frombuffer(row.ids, "<u4"), row.start)
    )
    encoded = [
        (doc_id, [*get_token_ids(tokenizer, text), 7]) for doc_id, text in documents
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), jobs.default_tokenizer(), end_id=1
        ).count()
        == 0
    )


def test_job_covers_every_token_exactly_once(spark, text_dir, tokenizer):
    ids_by_doc = {
        row["doc_id"]: [*get_token_ids(tokenizer, row["text"]), 1]
        for row in read_input(text_dir, "documents")
    }
    covered = Counter()
    for row in sorted(jobs.packing(spark, text_dir).collect()):
        assert (row.start, row.doc_tokens, row.offset) == (
            covered[row.doc_id],
            len(ids_by_doc[row.doc_id]),
            0,
        )
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        assert row.length.bit_count() == 1 and row.length <= 2048
        covered[row.doc_id] += row.length
    assert covered == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
