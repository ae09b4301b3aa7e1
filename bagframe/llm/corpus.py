"""Convert between the caller's documents DataFrame and the normalised view that the operators work on."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    min_by,
    octet_length,
    sha2,
    struct,
    xxhash64,
)

from bagframe.llm.groups import with_group_aggregates
from bagframe.operators.ordering import with_position
from bagframe.sources.workspace import checkpoint


def wrap_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"))


def unwrap_row(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, overwriting existing columns with the same names."""
    temp_names = {name: f"{name}_{uuid.uuid4().hex}" for name in results}
    computed_df = wrapped_df.select(
        "row", *(result.alias(temp_names[name]) for name, result in results.items())
    )
    flat_df = computed_df.select("row.*", *temp_names.values())
    return flat_df.withColumns(
        {name: col(temp) for name, temp in temp_names.items()}
    ).drop(*temp_names.values())


def total_text_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


@dataclass(frozen=True)
class Corpus:
    """Wrapped rows with ``doc``, an integer key that uniquely identifies and orders documents.

    ``rows`` holds all input rows, and ``documents`` is deduplicated to one row per ``doc``. If the input ids are
    non-null and unique, they are used as the key and the rows are not shuffled. Otherwise a surrogate key is assigned.
    """

    rows: DataFrame
    documents: DataFrame
    is_renumbered: bool

    @classmethod
    def of(cls, df: DataFrame) -> "Corpus":
        if (
            not df.groupBy("doc_id")
            .count()
            .filter("doc_id is null or count > 1")
            .count()
        ):
            rows = wrap_row(df).withColumn("doc", col("row.doc_id").cast("long"))
            return cls(rows, rows, is_renumbered=False)
        identity = struct(
            isnull("row.doc_id").alias("is_last"),
            "row.doc_id",
            sha2("row.text", 256).alias("sha"),
        )
        keyed_df = wrap_row(df).withColumn("identity", identity)
        positions_df = with_position(
            keyed_df.select("identity").distinct(), ["identity"]
        )
        rows = checkpoint(
            keyed_df.join(positions_df, "identity").selectExpr("row", "position as doc")
        )
        representative_row = min_by("row", xxhash64(col("row").cast("string")))
        return cls(
            rows,
            rows.groupBy("doc").agg(representative_row.alias("row")),
            is_renumbered=True,
        )

    @property
    def texts(self) -> DataFrame:
        return self.documents.select("doc", "row.text")

    def annotate(self, annotations_df: DataFrame, **results: Column) -> DataFrame:
        """Left join the annotations onto the input rows and add the result columns.

        ``annotations_df`` must have at most one row per ``doc``. Results can reference its columns and ``row``.
        """
        return unwrap_row(self.rows.join(annotations_df, "doc", "left"), **results)

    def with_id(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Look up the original ``doc_id`` for the ``doc`` key in ``key_col`` and add it as ``output_col``."""
        if not self.is_renumbered:
            return df.withColumn(output_col, col(key_col))
        ids_df = self.documents.select(
            col("doc").alias(key_col), col("row.doc_id").cast("long").alias(output_col)
        )
        return with_group_aggregates(
            df, [key_col], ["doc"], refine=lambda keys_df: keys_df.join(ids_df, key_col)
        )
