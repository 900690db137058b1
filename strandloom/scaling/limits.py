"""Size limits for tasks and broadcasts. They affect how work is partitioned, never the results."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    """A size limit whose `default` can be overridden with the Spark config key `setting`."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective limit for the Spark session of `df`."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum size of the broadcast side of a join, measured as serialized JSON.
BROADCAST_BYTES = Limit("spark.strandloom.broadcastBytes", 64 << 20)
# Maximum rows per key that a task sorts for a window or a join.
SORTED_ROWS = Limit("spark.strandloom.sortedRows", 1_000_000)
# Maximum bases whose k-mers a Python worker holds in memory at once.
SHARD_BASES = Limit("spark.strandloom.shardBases", 4_000_000)
# Maximum graph edges or chain segments that a Python worker holds in memory at once.
SHARD_ROWS = Limit("spark.strandloom.shardRows", 1_000_000)
# Maximum bytes that one task copies when concatenating part files into a single file.
COPY_BYTES = Limit("spark.strandloom.copyBytes", 512 << 20)
# Size of the byte range that one task reads from an uncompressed text file.
RANGE_BYTES = Limit("spark.strandloom.rangeBytes", 64 << 20)
# Maximum batches of k-mer counts that a shard sends per round. With more shards, the shuffle takes several rounds.
FAN_OUT = Limit("spark.strandloom.fanOut", 256)
