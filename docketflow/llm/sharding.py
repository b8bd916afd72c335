"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table.  The shards take turns claiming the first free slot in their order
until the table is full, so each owns nearly the same number of slots and
adding or removing a shard moves few of the others' slots.  A document's hash
picks a slot and the slot names the shard: one lookup per document, no
shuffle, and the same place in every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Prime, and over a hundred times the default number of shards, which keeps
#: the shards' shares within about one percent of each other.
TABLE_SIZE = 16381
SHARDS = 64


def fill_slots(shards: list[str], table_size: int = TABLE_SIZE) -> list[str]:
    """The shard that owns each slot.  ``table_size`` must be a prime and at
    least the number of shards; it bounds what is broadcast."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > table_size:
        raise ValueError("shards must be one or more distinct names, no more than slots")
    if table_size < 2 or any(table_size % k == 0 for k in range(2, int(table_size ** 0.5) + 1)):
        raise ValueError("table_size must be a prime")
    orders = [_preference(name, table_size) for name in shards]
    owner: list[str | None] = [None] * table_size
    free = table_size
    while free:
        for name, order in zip(shards, orders):
            if free:
                owner[next(slot for slot in order if owner[slot] is None)] = name
                free -= 1
    return owner


def _preference(name: str, table_size: int) -> Iterator[int]:
    """All slots in the order in which a shard wants them."""
    digest = hashlib.sha256(name.encode()).digest()
    start = int.from_bytes(digest[:8], "big") % table_size
    step = int.from_bytes(digest[8:16], "big") % (table_size - 1) + 1
    return ((start + step * k) % table_size for k in range(table_size))


def slot_table(spark: SparkSession, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """slot, shard: one row per slot."""
    number = {name: k for k, name in enumerate(shards)}
    owners = ",".join(str(number[name]) for name in fill_slots(shards, table_size))
    names = F.array(*[F.lit(name) for name in shards])
    return (spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
            .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def assign_shards(docs: DataFrame, shards: list[str] | None = None, key: str = "doc_id",
                  table_size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with slot and shard (columns of these names are replaced).

    Rows with equal keys share a shard; rows with a null key are placed
    together, like any other key.  Every row is placed, repeated ones too.
    """
    shards = shards or [f"shard-{k:03d}" for k in range(SHARDS)]
    slots = slot_table(docs.sparkSession, shards, table_size)
    place = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(table_size)).cast("int")
    return (docs.drop("slot", "shard").withColumn("slot", place)
            .join(F.broadcast(slots), "slot", "left")
            .select(*[c for c in docs.columns if c not in ("slot", "shard")], "slot", "shard"))
