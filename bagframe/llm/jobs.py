"""Jobs that run each text operator on a full table in a data directory and return a compact per-row report.

Input tables are Parquet: ``documents``, their ``labels``, ``benchmark`` items, web ``pages`` and ``conversations``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
)

from bagframe.llm.chat_format import format_conversations
from bagframe.llm.decontamination import find_contamination
from bagframe.llm.fingerprints import fingerprint_documents
from bagframe.llm.jaccard_join import group_near_duplicates
from bagframe.llm.line_dedup import remove_repeated_lines
from bagframe.llm.packing import bucket_chunks, tokenize_and_chunk
from bagframe.llm.pii import detect_pii
from bagframe.llm.reply_trees import turns_to_messages
from bagframe.llm.substring_dedup import remove_repeated_substrings
from bagframe.llm.thresholds import DEFAULT_THRESHOLD
from bagframe.llm.toxicity import classify_toxicity
from bagframe.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from bagframe.sources.tables import create_local_dataframe

# Default (host, path, verdict) rules, used when no rules table is provided.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
HOLD_OUT_ONE_IN = 5


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % HOLD_OUT_ONE_IN == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the deterministic 20% holdout set used for classifier evaluation."""
    return read(spark, data_dir, "labels").filter(~_is_held_out())


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words removed as duplicate 20-word spans, and a digest of the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeated_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_filter(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Report each page's matching rule and verdict, using the Parquet table at ``rules_path`` or else ``URL_RULES``."""
    schema = "host string, path string, verdict string"
    rules = (
        spark.read.schema(schema).parquet(rules_path)
        if rules_path
        else create_local_dataframe(spark, URL_RULES, schema)
    )
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from each document and report the removed line ranges."""
    deduplicated = remove_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_lines_removed",
        to_json("removed_runs").alias("runs"),
        "text",
    )


def chat_formatting(
    spark: SparkSession, data_dir: str, per_tree: int = 1, turns_per_row: int = 10_000
) -> DataFrame:
    """Format the best branches of each conversation as training text with a loss mask.

    A table with a ``parent_id`` column is read as trees of scored replies; otherwise it is a log ordered by ``turn``.
    """
    table = read(spark, data_dir, "conversations")
    messages = table if "parent_id" in table.columns else turns_to_messages(table)
    return format_conversations(
        messages, per_tree=per_tree, turns_per_row=turns_per_row
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of directly linked documents."""
    clustered = group_near_duplicates(read(spark, data_dir, "documents"))
    return clustered.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the high-confidence ones."""

    def format_spans(spans_col: str) -> Column:
        return expr(
            f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("certain_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("certain_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Build a manifest mapping each training sequence to its document chunk, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        read(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer(),
        END_OF_DOCUMENT,
    )
    manifest = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return bucket_chunks(manifest).selectExpr(
        *manifest.columns, "sequence_id", "0L as offset", "bucket"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, with predictions at the default and the per-language threshold."""
    scored = classify_toxicity(
        read(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and fingerprint, so it can be compared later without its text."""
    return fingerprint_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "n_chars", "fingerprint"
    )
