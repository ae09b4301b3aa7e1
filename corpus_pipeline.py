"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Run it as ``python corpus_pipeline.py <data folder> <output folder>``, or call ``run``. Every stage takes the session,
the previous stage's output, and the data folder. All stages except the last preserve the input schema.
Null and empty texts pass through every stage, duplicate rows are removed by the near-duplicate stage, and empty
input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bagframe.llm import jobs
from bagframe.llm.decontamination import drop_contaminated
from bagframe.llm.jaccard_join import drop_near_duplicates
from bagframe.llm.line_dedup import drop_repeated_lines
from bagframe.llm.packing import pack_documents
from bagframe.llm.toxicity import drop_toxic
from bagframe.session import build_session
from bagframe.sources.sinks import write_table
from bagframe.sources.workspace import resolve_output_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``."""
    return drop_toxic(docs, jobs.training_labels(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, drop documents left empty as a result, and update ``n_chars``."""
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in ``benchmark``."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents into sequences of token IDs, bucketed by length."""
    return pack_documents(docs, jobs.default_tokenizer(), jobs.END_OF_DOCUMENT)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("ngram_jaccard_join", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet under its name and read by the next."""
    output_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir",
        metavar="data_dir",
        help="the folder with documents, labels and benchmark",
    )
    parser.add_argument("output_dir", help="the folder to write the stages into")
    run(build_session("corpus pipeline"), **vars(parser.parse_args()))
