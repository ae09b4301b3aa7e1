"""Helpers for running a test module's jobs concurrently, since Spark scheduling dominates runtime on small tables."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import LARGE_DATA_CONF


@dataclass(frozen=True)
class Outcome:
    table: pa.Table
    data_dir: str
    output: Path

    @property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()


@dataclass(frozen=True)
class Run:
    """A job and its input dataset: ``sample``, ``empty`` or ``awkward``. ``awkward`` runs use the large-data code paths."""

    job: Callable[..., DataFrame]
    tables: str = "sample"

    def perform(self, spark: SparkSession, data_dir: str, output_dir: Path) -> Outcome:
        session = spark.newSession()
        if self.tables == "awkward":
            for key, value in LARGE_DATA_CONF.items():
                session.conf.set(key, value)
        writes_output = "output_dir" in inspect.signature(self.job).parameters
        result_df = (
            self.job(session, data_dir, str(output_dir))
            if writes_output
            else self.job(session, data_dir)
        )
        return Outcome(result_df.toArrow(), data_dir, output_dir)


def runs(job: Callable[..., DataFrame]) -> pytest.MarkDecorator:
    """Parametrize a test's ``outcome`` fixture with a run of ``job`` on the sample tables."""
    return pytest.mark.parametrize(
        "outcome", [Run(job)], indirect=True, ids=[job.__name__]
    )
