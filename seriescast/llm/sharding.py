"""Placement of rows on shards that moves few rows when shards come or go.

The shards take turns claiming slots of a table of prime size, each in its own fixed order of
preference, until the table is full.  A row's key is hashed to a slot, and the slot names the shard.
The table has a fixed number of slots whatever the data, so it is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SLOTS = 1_000_003


def is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n**0.5) + 1))


def claim_slots(shards: Sequence[str], size: int = 65537) -> list[int]:
    """The index of the owning shard for each of ``size`` slots; shares differ by one slot at most."""
    if not is_prime(size) or not len(shards) <= size <= MAX_SLOTS:
        raise ValueError(f"the number of slots must be a prime from the number of shards to {MAX_SLOTS}")
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct, and there must be one at least")

    def number(name: str, use: str) -> int:
        return int.from_bytes(hashlib.blake2b(f"{use}:{name}".encode(), digest_size=8).digest(), "big")

    place = [number(s, "start") % size for s in shards]
    step = [1 + number(s, "step") % (size - 1) for s in shards]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % size
        owner[place[shard]] = shard
    return owner


def shard_rows(
    rows: DataFrame,
    shards: Sequence[str],
    key_col: str = "doc_id",
    spread_col: str | None = None,
    spread: int = 1,
    size: int = 65537,
) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by a hash of ``key_col``; columns of those names are replaced.

    Equal keys share a shard.  Where a few keys hold much of the data, ``spread`` lets each key use up
    to that many slots, chosen by ``spread_col``.  A null key is a key like any other; empty tables
    stay empty; repeated rows stay.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(claim_slots(shards, size))], "slot int, shard string"
    )
    part = F.pmod(F.xxhash64(spread_col), F.lit(spread)) if spread_col else F.lit(0)
    slot = F.pmod(F.xxhash64(F.col(key_col), part), F.lit(size)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot").select(
        *[c for c in rows.columns if c not in ("slot", "shard")], "slot", "shard"
    )
