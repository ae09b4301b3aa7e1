import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from bagframe.llm.decontamination import BENCHMARK_BYTES
from bagframe.llm.groups import SALT_BUCKETS
from bagframe.llm.jaccard_join import CELL_SHINGLES
from bagframe.llm.tally import BLOCK_BYTES
from bagframe.llm.url_filter import RULES_PER_PASS
from tests.helpers import LARGE_DATA_CONF, overridden

SMALL_BLOCKS_CONF = {
    **LARGE_DATA_CONF,
    BLOCK_BYTES.key: "4000",
    CELL_SHINGLES.key: "4000",
    BENCHMARK_BYTES.key: "300",
    RULES_PER_PASS.key: "30",
    SALT_BUCKETS.key: "4",
}


@pytest.fixture
def in_many_pieces(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so that small tables are split into many blocks, cells and passes, like large ones."""
    with overridden(spark, SMALL_BLOCKS_CONF):
        yield


@pytest.fixture(scope="session")
def text_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
