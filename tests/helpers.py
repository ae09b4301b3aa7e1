"""Helpers for building small test inputs and comparing results."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from bagframe import settings
from bagframe.domain import CLASSES
from bagframe.sources.schemas import TABLES

LARGE_DATA_CONF = {
    settings.BROADCAST_BYTES.key: "-1",
    settings.HOT_KEY_ROWS.key: "25",
    settings.WINDOW_ROWS.key: "0",
    settings.CELL_POINTS.key: "50",
    settings.PART_IDS.key: "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

FAST_MODEL_CONF = {
    "spark.bagframe.model.forest": '{"numTrees": 8, "maxDepth": 6, "minInstancesPerNode": 5}',
    "spark.bagframe.model.boostedTrees": '{"maxIter": 8, "maxDepth": 3, "minInstancesPerNode": 10}',
}


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def timestamp_at_hour(hours: float) -> datetime:
    """Return the UTC timestamp ``hours`` hours after the start of the survey."""
    return datetime(1994, 11, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Omitted columns are null; ``row_id`` defaults to the row index."""
    rows_with_ids = [{"row_id": index, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(TABLES[table]))


def make_df(
    spark: SparkSession, rows: Sequence[Mapping], table: str = "survey_train"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLES[table])


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_input(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = TABLES) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(sql).to_arrow_table()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _columns(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def macro_f1(y_true: Sequence[int], y_pred: Sequence[int]) -> float:
    y_true, y_pred = np.asarray(y_true), np.asarray(y_pred)
    true_positives = [np.sum((y_true == code) & (y_pred == code)) for code in range(3)]
    return np.mean(
        [
            2
            * true_positives[code]
            / max(1, np.sum(y_true == code) + np.sum(y_pred == code))
            for code in range(3)
        ]
    )


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_csv_folder(folder: Path) -> list[dict]:
    """Read the records from all CSV part files in ``folder``. Each file must have a header."""
    return [
        record
        for part in folder.glob("*.csv")
        for record in csv.DictReader(part.read_text().splitlines())
    ]


def get_household_labels(persons: Sequence[Mapping]) -> dict[int, int]:
    """Map each household to the class index of its first valid label, ordered by ``row_id``."""
    labels = {}
    for person in sorted(persons, key=lambda person: person["row_id"]):
        if person["bag_id"] is not None and person["label"] in CLASSES:
            labels.setdefault(person["bag_id"], CLASSES.index(person["label"]))
    return labels
