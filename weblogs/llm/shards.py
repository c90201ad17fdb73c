"""Sharding by a lookup table that shards fill in turn.

Every shard ranks the slots of a prime-sized table in its own order of
preference: a start and a step drawn from its name, which visit each slot
once. Shards take turns claiming their next free slot until none is left, so
their shares differ by one slot at most, and adding or removing a shard moves
few keys. A key's slot is its hash modulo the table's size.

Null keys have a slot like others. Rows of one key stay in one shard, but are
spread over several files by their text, so a frequent key makes no large file.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weblogs.session import new_work_dir

# A prime, and the most slots there can be; the table sent to all tasks is this small.
SLOTS = 65_537
FILES = 4


def filled_table(names: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number in each slot. `slots` must be prime, and `names` distinct and not more than the slots."""
    if not names or len(set(names)) != len(names) or len(names) > slots:
        raise ValueError("shards need distinct names, at least one and at most one for each slot")
    drawn = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "big") for name in names]
    place = [d % slots for d in drawn]
    step = [d // slots % (slots - 1) + 1 for d in drawn]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(names)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            table[place[shard]] = shard
            free -= 1
            if not free:
                return table


def with_shard(df: DataFrame, key: str, names: list[str], slots: int = SLOTS) -> DataFrame:
    """Add `slot` and `shard`, a shard's name, to each row."""
    rows = [(slot, names[shard]) for slot, shard in enumerate(filled_table(names, slots))]
    table = df.sparkSession.createDataFrame(rows, "slot int, shard string")
    placed = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot")


def write_shards(df: DataFrame, key: str, names: list[str], path: str, files: int = FILES) -> None:
    """Write each shard to a folder `shard=<name>` of about `files` Parquet files below `path`."""
    placed = with_shard(df, key, names)
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(files))
    placed.repartition("shard", spread).write.partitionBy("shard").parquet(path)


def sharded(df: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Write the shards to a new folder in the cluster's shared storage and read them back."""
    path = new_work_dir(df.sparkSession, "shards")
    write_shards(df, key, names, path)
    added = StructType.fromDDL("slot int, shard string")
    return df.sparkSession.read.schema(StructType(df.schema.fields + added.fields)).parquet(path)
