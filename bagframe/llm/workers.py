"""Running NumPy code on Arrow batches of text inside Spark's tasks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import bagframe
from bagframe.llm.arrays import find_run_starts

# The working arrays for this much text stay near the processor, whatever the size of Spark's batches.
SLICE_BYTES = 1 << 20


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Let workers that share this machine's files import the library. Others get it through ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(bagframe.__file__).resolve().parent.parent)
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Consecutive rows with about so many bytes of text. No text is cut."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = find_run_starts((np.cumsum(lengths) - lengths) // slice_bytes)[1:].tolist()
    return map(slice, [0, *cuts], [*cuts, len(texts)])


def text_udf(
    function: Callable[..., pa.Array], result_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function of a function of Arrow arrays, which is given slices by the size of the first."""
    add_library_to_worker_path(SparkSession.active())

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = iter_text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    in_slices.__name__ = function.__name__.lstrip("_")
    return arrow_udf(in_slices, result_type)
