"""Small synthetic corpora with edge-case rows for testing operators."""

import hashlib
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bagframe.sources.tables import create_local_dataframe

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal temporary columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "block",
    "pos",
    "start",
    "found",
    "runs",
    "lines",
    "label",
    "component",
    "_salt",
    "a.b",
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold_case(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_documents_with_edge_cases(texts: Sequence[str]) -> list[Document]:
    """Assign random IDs to the texts, and add null and empty texts, null and duplicate IDs, and exact duplicate rows."""
    ids = random.Random(0).sample(range(-50, 10 * len(texts)), len(texts))
    documents = list(zip(ids, texts))
    blank_docs = [(-100, None), (-101, ""), (-102, " \t\n"), (None, None)]
    duplicate_text_docs = [
        (None, texts[1]),
        (None, texts[2]),
        (ids[3], texts[4]),
        (2**62, texts[0]),
    ]
    return [*documents, *blank_docs, *duplicate_text_docs, documents[5], documents[5]]


def sort_distinct_documents(documents: Iterable[Document]) -> list[Document]:
    """Deduplicate the documents and sort them by ID (nulls last), then by text hash."""
    return sorted(
        set(documents),
        key=lambda row: (
            row[0] is None,
            row[0],
            "" if row[1] is None else sha256(row[1]),
        ),
    )


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a DataFrame in which ``original`` is a copy of ``text`` and each conflicting column holds its own name."""
    schema = ", ".join(
        [
            "doc_id long, text string, original string, lang string",
            *(f"`{n}` string" for n in CONFLICTING_COLUMNS),
        ]
    )
    return create_local_dataframe(
        spark,
        [
            (doc_id, text, text, None, *CONFLICTING_COLUMNS)
            for doc_id, text in documents
        ],
        schema,
    )


def collect_and_check_rows(result: DataFrame, n_rows: int) -> list[dict]:
    """Collect an operator's output, asserting that the row count and the passthrough columns are preserved."""
    rows = result.toArrow().to_pylist()
    assert len(rows) == n_rows
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows
