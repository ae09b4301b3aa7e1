"""Tests for raw CSV ingestion, using Python's csv module as the reference implementation."""

import csv
import math
import re
from collections import Counter

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from bagframe.functions.csv_fields import split_fields
from bagframe.plans.ingest import ingest_survey_csv
from bagframe.sources.schemas import DOUBLE, INT, LABELLED_FIELDS, TEXT
from bagframe.sources.tables import create_local_dataframe
from bagframe.streaming.records import stream_ingest_csv
from tests.helpers import overridden, read_input, write_inputs

HEADER = ",".join(LABELLED_FIELDS)


def record(**overrides: str) -> str:
    return ",".join(overrides.get(name, "1") for name in LABELLED_FIELDS)


# Synthetic test data with deliberately malformed lines.
DIRTY_LINES = [
    HEADER,
    record(),
    record(
        occupation='"Clerk, ""senior"""',
        race=" padded ",
        sex='""',
        education="",
        workclass='5" disk',
    ),
    record(
        bag_id='"12"',
        hours_per_week="-0",
        capital_gain="-3.50",
        person_idx="0" * 30 + "7",
        bag_size='""',
    ),
    record(label='"never closed, ""ever'),
    record(occupation='"never closed'),
    record(occupation='"' + '""x,' * 20_000 + '"'),
    record(person_idx="2147483647", bag_id="-9223372036854775808"),
    *(
        record(person_idx=text)
        for text in ("2147483648", "1.0", "+1", " 1", "1 ", "-", "٣", "ten")
    ),
    *(
        record(capital_gain=text)
        for text in ("1e3", "NaN", "Infinity", ".5", "5.", "1d", "9" * 400)
    ),
    record(bag_id="9223372036854775808"),
    record() + ",",
    record()[:-2],
    "," * 28,
    " ",
    "",
    None,
    HEADER,
]


def typed(text: str, data_type) -> object:
    if text == "" or data_type == TEXT:
        return text or None
    if (
        data_type == DOUBLE
        and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    bound = 2**31 if data_type == INT else 2**63
    if (
        data_type != DOUBLE
        and re.fullmatch("-?[0-9]+", text)
        and -bound <= int(text) < bound
    ):
        return int(text)
    raise ValueError(text)


def parse_line(file_name: str, line: str | None) -> dict:
    split = "train" if file_name.startswith("train") else "test"
    row = {"split": split, **dict.fromkeys(LABELLED_FIELDS)}
    if not line or line.startswith("bag_id,"):
        return {**row, "status": "skipped"}
    fields = next(csv.reader([line]))
    if len(fields) != (29 if split == "train" else 28):
        return {**row, "status": "bad_field_count"}
    try:
        return {
            **row,
            "status": "ok",
            **dict(zip(LABELLED_FIELDS, map(typed, fields, LABELLED_FIELDS.values()))),
        }
    except ValueError:
        return {**row, "status": "bad_number"}


@pytest.fixture(params=["sample", "dirty"])
def data_dir(request, sample_dir, tmp_path) -> str:
    lines = [
        {
            "line_id": 1000 * file_index + line_no,
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for file_index, file_name in enumerate(["train_1.csv", "other.csv"])
        for line_no, line in enumerate(DIRTY_LINES, start=1)
    ]
    return (
        sample_dir
        if request.param == "sample"
        else write_inputs(tmp_path / "in", survey_lines=lines)
    )


def test_each_record_is_loaded_or_quarantined_exactly_once(spark, data_dir, tmp_path):
    lines = {row["line_id"]: row for row in read_input(data_dir, "survey_lines")}
    expected = {
        key: {"line_id": key, **parse_line(row["file_name"], row["line"])}
        for key, row in lines.items()
    }
    ingest_survey_csv(spark, data_dir, str(tmp_path))
    rerun_rows = ingest_survey_csv(spark, data_dir, str(tmp_path)).collect()
    assert {row.line_id: row.asDict() for row in rerun_rows} == {
        line_id: row for line_id, row in expected.items() if row["status"] != "skipped"
    }
    for split in ("train", "test"):
        valid_ids = [
            line_id
            for line_id, row in expected.items()
            if (row["split"], row["status"]) == (split, "ok")
        ]
        assert sorted(pd.read_parquet(tmp_path / split).line_id) == sorted(valid_ids)
    assert pd.read_parquet(tmp_path / "quarantine").sort_values("line_id").to_dict(
        "records"
    ) == [
        {**lines[key], "reason": row["status"]}
        for key, row in sorted(expected.items())
        if "bad" in row["status"]
    ]


def test_stream_reports_status_counts_per_file(spark, data_dir):
    lines = read_input(data_dir, "survey_lines")
    expected = Counter(
        (row["file_name"], f"n_{parse_line(row['file_name'], row['line'])['status']}")
        for row in lines
    )
    expected += Counter((row["file_name"], "n_lines") for row in lines)
    counts_df = stream_ingest_csv(spark, data_dir)
    actual = {
        (row.file_name, column): row[column]
        for row in counts_df.collect()
        for column in counts_df.columns[1:]
    }
    assert Counter(actual) == expected


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.text('",,a \\', min_size=1, max_size=12), min_size=100, max_size=100)
)
def test_split_fields_matches_python_csv_reader(spark, lines):
    fields_df = create_local_dataframe(spark, zip(lines), "line string").select(
        "line", split_fields(col("line"))
    )
    assert dict(fields_df.collect()) == {
        line: next(csv.reader([line])) for line in lines
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "deliveries").mkdir()
    for file_name in ("train_a.csv", "train_b.csv"):
        records = [record(bag_id=str(line_no)) for line_no in range(2, 300)]
        (tmp_path / "deliveries" / file_name).write_text(
            "\n".join([HEADER, *records, "cut,off"])
        )
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        ingest_survey_csv(spark, str(tmp_path), str(tmp_path / "out"))
    train_pdf = pd.read_parquet(tmp_path / "out" / "train")
    assert len(train_pdf) == 2 * 298 and (train_pdf.line_no == train_pdf.bag_id).all()
    assert pd.read_parquet(tmp_path / "out" / "quarantine").line_no.tolist() == [
        300,
        300,
    ]


def test_stream_ingests_each_file_exactly_once(spark, tmp_path):
    (tmp_path / "deliveries").mkdir()
    for bag_id in (1, 2):
        input_file = tmp_path / "deliveries" / f"train_{bag_id}.csv"
        input_file.write_text(f"{HEADER}\n{record(bag_id=str(bag_id))}\ncut,off\n")
        stream_ingest_csv(spark, str(tmp_path), str(tmp_path / "out"))
    counts_df = stream_ingest_csv(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, counts_df.collect())) == [
        ("train_1.csv", 3, 1, 1, 0, 1),
        ("train_2.csv", 3, 1, 1, 0, 1),
    ]
    assert sorted(pd.read_parquet(tmp_path / "out" / "train").bag_id) == [1, 2]
