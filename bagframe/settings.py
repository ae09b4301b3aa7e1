"""Spark config options that tune physical execution. Only ``SHARED_PASS_ROWS`` can affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the session config."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size in bytes of a lookup table that can be broadcast.
BROADCAST_BYTES = IntSetting("spark.bagframe.broadcastBytes", 32 * 1024 * 1024)

# Keys with more rows than this are treated as skewed and split across multiple tasks.
HOT_KEY_ROWS = IntSetting("spark.bagframe.hotKeyRows", 10_000)

# Running totals use plain window functions up to this row count, and range partitioning above it.
WINDOW_ROWS = IntSetting("spark.bagframe.windowRows", 500_000)

# Above this row count, the string values of household members are packed into a number before the shuffle.
PLAIN_TEXT_ROWS = IntSetting("spark.bagframe.plainTextRows", 250_000)

# Approximate number of vectors per cell in the nearest neighbour search.
CELL_POINTS = IntSetting("spark.bagframe.cellPoints", 2_500)

# Number of independent Spark jobs submitted concurrently, such as the model fits in a parameter sweep.
CONCURRENT_JOBS = IntSetting("spark.bagframe.concurrentJobs", 10)

# Maximum rows per core held in memory across concurrent model fits, at about 500 bytes per row.
# A random forest within this limit uses up to 300 more bytes per row for its node cache.
FIT_ROWS_PER_CORE = IntSetting("spark.bagframe.fitRowsPerCore", 750_000)

# Feature exports above this row count are written as gzipped CSV.
PLAIN_CSV_ROWS = IntSetting("spark.bagframe.plainCsvRows", 1_000_000)

# Maximum number of new files a stream reads per micro-batch.
FILES_PER_BATCH = IntSetting("spark.bagframe.filesPerBatch", 1_000)

# Number of consecutive IDs per partition of a keyed table. Fixed when the table is initialized.
PART_IDS = IntSetting("spark.bagframe.partIds", 65_536)

# Above this row count, models share training passes. They follow Spark ML's algorithms with different random draws.
SHARED_PASS_ROWS = IntSetting("spark.bagframe.sharedPassRows", 250_000)
