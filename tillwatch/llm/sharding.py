"""Sharding by consistent hashing with a lookup table (Eisenbud et al., "Maglev", 2016).

A prime-sized table is populated round-robin, with each shard taking the next free slot in its own permutation.
Slot counts therefore differ by at most one between shards, and adding or removing a shard reassigns close to the
minimum number of rows. The table depends only on the shards, not the data, and rows never leave the JVM.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21


def build_lookup_table(
    shards: Iterable[int], table_size: int = TABLE_SIZE
) -> list[int]:
    """Build the slot-to-shard table. `table_size` should be at least 100 times the shard count and never change."""
    shards = sorted(set(shards))
    if not 2 <= table_size <= MAX_TABLE_SIZE or any(
        table_size % factor == 0 for factor in range(2, math.isqrt(table_size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, got {table_size}"
        )
    if not 0 < len(shards) <= table_size:
        raise ValueError(
            f"there must be between 1 and {table_size} shards, got {len(shards)}"
        )
    permutations = {shard: _slot_permutation(shard, table_size) for shard in shards}
    shard_by_slot: dict[int, int] = {}
    for shard in islice(cycle(shards), table_size):
        shard_by_slot[
            next(slot for slot in permutations[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(table_size)]


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the `slot` that each row's `key` hashes to and the `shard` assigned to that slot.

    All rows are preserved. Rows with equal keys share a shard, as do all rows with a null key. Other columns do not
    affect the assignment, and existing `slot` or `shard` columns are replaced. The broadcast lookup table has
    `table_size` rows regardless of the input size.
    """
    shard_by_slot = split(
        lit(",".join(map(str, build_lookup_table(shards, table_size)))), ","
    ).cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot).alias("slot", "shard")
    )
    hashed_df = df.withColumn(
        "slot", pmod(xxhash64(key), lit(table_size)).cast("int")
    ).drop("shard")
    return hashed_df.join(
        broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(hashed_df["slot"])


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Write `df` to the new directory `path`, partitioned as `shard=<number>`, and read it back.

    A shard that is too large for one task is written by several. Empty shards get no partition directory.
    """
    sharded_df = assign_shards(df, shards, key, table_size)
    sharded_df.hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_permutation(shard: int, table_size: int) -> Iterator[int]:
    """Generate the shard's slot permutation. The table size is prime, so any stride visits each slot exactly once."""
    stride, offset = divmod(
        int.from_bytes(hashlib.sha256(str(shard).encode()).digest()), table_size
    )
    stride = stride % (table_size - 1) + 1
    return ((offset + i * stride) % table_size for i in range(table_size))
