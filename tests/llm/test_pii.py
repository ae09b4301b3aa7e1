"""All addresses, numbers and credentials in this module are synthetic test data."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bagframe.llm import jobs
from bagframe.llm.pii import SpanModel, detect_pii
from bagframe.llm.pii_candidates import CANDIDATE_GENERATORS
from bagframe.llm.pii_examples import generate_synthetic_examples
from tests.helpers import get_physical_plan, read_input
from tests.llm.corpora import (
    make_documents_df,
    collect_and_check_rows,
    sha256,
    make_documents_with_edge_cases,
)


def count_digits(value):
    return len(re.sub("[^0-9]", "", value))


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.sub("[^0-9]", "", value))]
    return (
        sum(digits[0::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= count_digits(value) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= count_digits(value) <= 15),
}

REDACTIONS = {
    "😀 write to ann.lee@example.com today": "😀 write to [EMAIL] today",
    "or else ann [at] example [dot] org, thanks": "or else [EMAIL], thanks",
    "Please call 415-555-0134 after six.": "Please call [PHONE] after six.",
    "seen +1 (826) 555-0181 192.0.2.204 there": "seen [PHONE] [IP] there",
    "she was born on 03.11.1984 in town": "she was born on [BIRTH_DATE] in town",
    'set token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" here': 'set token = "[SECRET]" here',
    "pay with 4111 1111 1111 1111 or DE89 3704 0044 0532 0130 00": "pay with [CARD] or [IBAN]",
    "the shop opened on 03.11.1984 in town": None,
    "see commit 04dbebab91ab85687d33eeaaf9ac699e1188f962 and version 2.0.": None,
    "parcel 9807915762804491 weighs 12.5 kg": None,
}


def find_reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def propose(text):
    return [
        candidate
        for generator in CANDIDATE_GENERATORS
        for candidate in generator.candidates(text)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.fit(generate_synthetic_examples(spark))


@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-+_ ()0é",
                "a@b.c",
                "1.2.3",
                "255",
                "256",
                "555-0",
                "4111111111111111",
            ]
        )
    )
)
@settings(max_examples=2000, deadline=None)
def test_certain_spans_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [
        candidate[:3] for candidate in propose(text) if candidate.is_certain
    ] == find_reference_pii_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "a.", "a@", "+1", ":", "a-"])
def test_candidate_generation_takes_linear_time_on_repetitive_input(unit):
    start_time = time.process_time()
    propose(unit * 50_000 + " @ 1")
    assert time.process_time() - start_time < 10


def test_redacts_by_format_and_context_on_edge_cases(spark, model):
    long_text = "filler " * 200_000
    expected = {**REDACTIONS, f"{long_text}10.0.0.1": f"{long_text}[IP]"}
    documents = make_documents_with_edge_cases(list(expected))
    for row in collect_and_check_rows(
        detect_pii(make_documents_df(spark, documents), model), len(documents)
    ):
        assert row["redacted_text"] == (expected.get(row["text"]) or row["text"])
        assert [
            tuple(span.values()) for span in row["certain_spans"]
        ] == find_reference_pii_spans(row["text"])
        assert all(span in row["spans"] for span in row["certain_spans"])


def test_model_outperforms_strict_patterns_on_unseen_examples(spark, model):
    examples_df = generate_synthetic_examples(spark, 1000, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    rows = detect_pii(examples_df, model).collect()
    true_spans, predicted_spans, certain_spans = (
        {(row.doc_id, *span) for row in rows for span in row[column]}
        for column in ("truth", "spans", "certain_spans")
    )
    assert len(true_spans & predicted_spans) > 0.95 * max(
        len(true_spans), len(predicted_spans)
    )
    assert len(true_spans & certain_spans) < 0.5 * len(true_spans)


def test_empty_input_returns_no_rows(spark, model):
    assert detect_pii(make_documents_df(spark, []), model).count() == 0


def test_job_reports_certain_spans_and_ignores_plain_prose(spark, text_dir):
    texts = {row["doc_id"]: row["text"] for row in read_input(text_dir, "documents")}
    result_df = jobs.personal_data(spark, text_dir)
    assert get_physical_plan(result_df).count("text:string") == 1
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        certain_spans = find_reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in certain_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in certain_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans
