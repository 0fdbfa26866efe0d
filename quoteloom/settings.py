"""Size thresholds that control how work is partitioned, read from the Spark session config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer option that can be set with ``--conf key=value``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)

# A key with fewer rows than this is never split across tasks.
MIN_CHUNK_ROWS = Setting("spark.quoteloom.minChunkRows", 32_768)

# Derived tables with more rows than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_ROWS = Setting("spark.quoteloom.maxBroadcastRows", 1_000_000)

# Instruments per tile in pairwise comparisons; one task compares two tiles.
TILE_SIZE = Setting("spark.quoteloom.tileSize", 512)

# Graphs with more edges than this are contracted with joins before a single task processes them.
MAX_EDGES_PER_TASK = Setting("spark.quoteloom.maxEdgesPerTask", 1_000_000)

# Target rows per bucket for a full write of a family table.
BUCKET_ROWS = Setting("spark.quoteloom.bucketRows", 8_388_608)

# Target rows for each task to sort and write when a family table may have duplicate dates.
ROWS_PER_WRITER = Setting("spark.quoteloom.rowsPerWriter", 524_288)

# Maximum files per micro-batch when a stream is catching up on a backlog.
MAX_FILES_PER_BATCH = Setting("spark.quoteloom.maxFilesPerBatch", 10_000)
