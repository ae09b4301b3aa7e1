import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import array, lit, struct

from bagframe.llm import jobs
from bagframe.llm.fingerprints import (
    common_extension_lengths,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    span_hashes,
)
from bagframe.llm.prefix_hashes import MODULI_AND_BASES, STRIDE, PrefixHashes
from bagframe.sources.tables import create_local_dataframe
from tests.llm.corpora import (
    make_documents_df,
    collect_and_check_rows,
    make_documents_with_edge_cases,
)

ALPHABET = "aab\x00é\U0010ffff"


def text_of(rng, length):
    return "".join(rng.choices(ALPHABET, k=length))


def generate_edited_pairs():
    rng = random.Random(12)
    pairs = [
        (None, ""),
        ("", "a"),
        ("a" * 32, "a" * 33),
        ("a", "a\x00"),
        ("same", "same"),
    ]
    for length in [*range(40), 255, 256, 3 * STRIDE, 400_000]:
        text = text_of(rng, length)
        edit_pos = rng.randint(0, length)
        inserted = text_of(rng, rng.randrange(3))
        pairs.append(
            (text, text[:edit_pos] + inserted + text[edit_pos + rng.randrange(3) :])
        )
    return pairs


def test_span_hashes_match_reference_polynomial_hash():
    rng = random.Random(13)
    texts = ["x", text_of(rng, 3 * STRIDE), "\U0010ffff" * 2 * STRIDE]
    hashes = PrefixHashes(pa.array(texts))
    for row, start, length in [
        (0, 1, 0),
        (1, 0, 3 * STRIDE),
        (1, STRIDE - 2, 5),
        (2, 7, 2 * STRIDE - 7),
    ]:
        span = texts[row][start : start + length]
        high, low = (
            sum(
                (ord(character) + 1) * pow(base, pos, modulus)
                for pos, character in enumerate(span)
            )
            % modulus
            for modulus, base in MODULI_AND_BASES
        )
        assert hashes.span(*np.array([[row], [start], [length]])).tolist() == [
            high << 32 | low
        ]


def test_span_hashes_are_equal_iff_substrings_are_equal(spark):
    rng = random.Random(14)
    spans = [{"start": start, "end": end} for start in range(14) for end in range(14)]
    rows = [(text_of(rng, 12), spans) for _ in range(20)] + [
        (None, spans),
        ("abc", None),
    ]
    df = create_local_dataframe(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    text_hash_pairs = {
        ((row.text or "")[span.start : span.end], value)
        for row in df.withColumn("hashes", span_hashes("text", "spans")).collect()
        for span, value in zip(row.spans or [], row.hashes, strict=True)
    }
    assert (
        len(text_hash_pairs)
        == len({text for text, _ in text_hash_pairs})
        == len({value for _, value in text_hash_pairs})
    )


def test_common_extension_lengths_match_brute_force(spark):
    starts = [(0, 0), (1, 0), (0, 2), (9, 9), (30, 31), (10**6, 0)]
    starts_col = array(
        *(
            struct(lit(start_a).alias("a"), lit(start_b).alias("b"))
            for start_a, start_b in [*starts, (-1, None)]
        )
    )
    pairs_df = create_local_dataframe(
        spark, generate_edited_pairs(), "text string, other string"
    )
    for text, other, lengths in pairs_df.withColumn(
        "found", common_extension_lengths("text", "other", starts_col)
    ).collect():
        assert lengths == [
            *(
                len(commonprefix([(text or "")[start_a:], other[start_b:]]))
                for start_a, start_b in starts
            ),
            0,
        ]


def test_similarity_is_close_lower_bound_on_common_prefix_and_suffix_ratio(spark):
    left = fingerprint("text")
    right = fingerprint("other")
    pairs_df = create_local_dataframe(
        spark, generate_edited_pairs(), "text string, other string"
    )
    for text, edited, forward, backward in pairs_df.select(
        "*", fingerprint_similarity(left, right), fingerprint_similarity(right, left)
    ).collect():
        text = text or ""
        common_length = len(commonprefix([text, edited])) + len(
            commonprefix([text[::-1], edited[::-1]])
        )
        exact_ratio = (
            1
            if text == edited
            else min(common_length, len(text), len(edited))
            / max(len(text), len(edited))
        )
        assert exact_ratio - 0.25 <= forward == backward <= exact_ratio
        assert (forward == 1) == (text == edited)


def test_fingerprints_are_equal_iff_texts_are_equal_on_edge_cases(spark):
    documents = make_documents_with_edge_cases(
        [text or "" for pair in generate_edited_pairs() for text in pair]
    )
    rows = collect_and_check_rows(
        fingerprint_documents(make_documents_df(spark, documents)), len(documents)
    )
    pairs = {(row["text"] or "", row["fingerprint"]) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({value for _, value in pairs})
    )
    assert all(
        row["n_chars"] == len(row["text"] or "") and len(row["fingerprint"]) <= 512
        for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).count() == 0


def test_job_fingerprints_are_equal_iff_texts_are_equal(spark, text_dir):
    texts = dict(
        jobs.read(spark, text_dir, "documents").select("doc_id", "text").collect()
    )
    rows = jobs.fingerprints(spark, text_dir).collect()
    assert {row.doc_id: row.n_chars for row in rows} == {
        doc_id: len(text) for doc_id, text in texts.items()
    }
    pairs = {(texts[row.doc_id], row.fingerprint) for row in rows}
    assert (
        len(pairs)
        == len(set(texts.values()))
        == len({row.fingerprint for row in rows})
        < len(rows)
    )
