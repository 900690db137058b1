"""Balanced, stable assignment of documents to shards using Maglev consistent hashing (Eisenbud et al. 2016)."""

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from strandloom.llm.documents import unique_column_name

# The lookup table is built on the driver and broadcast, so its size is capped. This balances 20,000 shards within 1%.
MAX_SLOTS = 1 << 21


def shard_names(n_shards: int) -> list[str]:
    """Return `n_shards` shard names. Increasing the count appends names without changing existing ones."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def build_slot_table(shards: Iterable[str], n_slots: int = 65_537) -> list[str]:
    """Build the slot-to-shard lookup table by assigning each shard, round-robin, its most preferred free slot.

    Slot counts differ by at most one between shards. Preferences depend only on the shard name, so for a fixed
    `n_slots`, adding or removing a shard reassigns few slots among the other shards.
    """
    names = sorted(set(shards))
    if not 0 < len(names) <= n_slots <= MAX_SLOTS or not _is_prime(n_slots):
        raise ValueError(
            f"There must be a shard, and n_slots must be a prime from their number up to {MAX_SLOTS}."
        )
    shard_by_slot: dict[int, str] = {}
    round_robin = cycle(
        [(name, _iter_slot_preferences(name, n_slots)) for name in names]
    )
    for name, preferences in islice(round_robin, n_slots):
        shard_by_slot[
            next(slot for slot in preferences if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(n_slots)]


def assign_shards(docs: DataFrame, slot_table: list[str], seed: int = 0) -> DataFrame:
    """Add `slot` and `shard` columns by broadcast-joining `slot_table`, without a shuffle.

    The slot is a hash of `doc_id`, so an edited document keeps its shard, and skewed sources or duplicate texts
    are distributed evenly. If `doc_id` is null, the text is hashed instead, even when it is null, empty or very
    long. Rows with the same id share a shard. An empty DataFrame yields an empty result. Existing columns with
    the same names are overwritten.
    """
    slot_col = unique_column_name(docs, "_slot")
    shard_col = unique_column_name(docs, "_shard")
    lookup = docs.sparkSession.createDataFrame(
        pa.table({slot_col: range(len(slot_table)), shard_col: slot_table})
    )
    doc_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    return (
        docs.withColumn(slot_col, pmod(doc_hash, lit(len(slot_table))))
        .join(broadcast(lookup), slot_col, "left")
        .withColumns({"slot": col(slot_col), "shard": col(shard_col)})
        .drop(slot_col, shard_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    A shard too large for one task is split across several tasks.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _iter_slot_preferences(name: str, n_slots: int) -> Iterator[int]:
    # n_slots is prime, so any stride visits every slot.
    offset = xxhash.xxh64_intdigest(name.encode(), seed=0) % n_slots
    stride = xxhash.xxh64_intdigest(name.encode(), seed=1) % (n_slots - 1) + 1
    return ((offset + i * stride) % n_slots for i in range(n_slots))
