"""Shuffle rows uniformly into shards of exact size.

The shuffle runs in two rounds around one exchange.  A communication matrix
says how many rows each part of the input sends to each block of the output;
drawn from the multivariate hypergeometric distribution, it gives every
arrangement the same chance while all block sizes are exact.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.words import set_aside


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are good.

    Inverts the distribution from its mode outwards, which takes about as many
    steps as its standard deviation.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    mode = min(high, max(low, (draws + 1) * (good + 1) // (good + bad + 2)))
    at_mode = math.exp(log_choose(good, mode) + log_choose(bad, draws - mode) - log_choose(good + bad, draws))
    left = rng.random() - at_mode
    up = down = mode
    p_up = p_down = at_mode
    while left >= 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1))
            up += 1
            left -= p_up
            if left < 0:
                return up
        if down > low:
            p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1))
            down -= 1
            left -= p_down
            if left < 0:
                return down
    return mode


def communication_matrix(rows: Sequence[int], columns: Sequence[int], seed: int) -> list[list[int]]:
    """A random matrix of counts with the given row and column sums, as a uniform shuffle would make it."""
    rng, open_, left = random.Random(seed), list(columns), sum(columns)
    matrix = []
    for n in rows:
        line, rest = [], left
        left -= n
        for i, size in enumerate(open_):
            rest -= size
            k = hypergeometric(rng, size, rest, n)
            line.append(k)
            open_[i] -= k
            n -= k
        matrix.append(line)
    return matrix


def shuffle_into_shards(df: DataFrame, keys: Sequence[str], *, shards: int = 40, parts: int = 1024,
                        block_rows: int = 1_000_000, blocks_per_shard: int = 25, seed: int = 23) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by at most one row.  ``keys`` are the columns that tell
    rows apart: they seed the random order, so a task that is run again after
    the loss of an executor deals its rows out as before.  Rows are dealt into
    ``parts`` by hash; each part orders its rows at random and sends the
    counts that the matrix gives it to the blocks; each block orders what it
    has received at random again.  A shard is one block, or up to
    ``blocks_per_shard`` of them when it has more than ``block_rows`` rows, so
    no task sorts a whole shard of a large table.

    Only the counts of the parts and the matrix pass through the driver; their
    size is set by the parameters, not by the data.

    Null keys count as values; rows that are equal in all keys share a part
    and take their shards in any order; an empty table gives no rows.  Columns
    of ``df`` named shard or slot are replaced.
    """
    df, own_names = set_aside(df, "_part", "_upto", "_nth", "_block")
    renamed = {old: new for new, old in own_names.items()}
    keys = [renamed.get(k, k) for k in keys]

    def place(turn: int) -> F.Column:
        return F.xxhash64(F.lit(seed + turn), *[F.col(k) for k in keys])

    part = F.pmod(place(0), F.lit(parts)).cast("int")
    counts = {r["part"]: r["count"] for r in df.groupBy(part.alias("part")).count().collect()}
    total = sum(counts.values())
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    blocks = min(blocks_per_shard, max(1, -(-max(sizes) // block_rows)))
    starts = [(s, size * b // blocks, size * (b + 1) // blocks) for s, size in enumerate(sizes) for b in range(blocks)]
    matrix = communication_matrix(list(counts.values()), [end - start for _, start, end in starts], seed)
    upto = [{"_part": p, "_upto": [sum(line[:i + 1]) for i in range(len(line))]}
            for p, line in zip(counts, matrix, strict=True)]

    spark = df.sparkSession
    sends = spark.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(upto)), "array<struct<_part:int,_upto:array<bigint>>>")))
    first_slots = F.lit([start for _, start, _ in starts])
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    local = Window.partitionBy("_part").orderBy(place(1), *keys)
    dealt = (df.select(*kept, part.alias("_part"))
             .withColumn("_nth", F.row_number().over(local))
             .join(F.broadcast(sends), "_part")
             .withColumn("_block", F.size(F.filter("_upto", lambda upto_: upto_ < F.col("_nth"))))
             .select(*kept, "_block"))
    again = Window.partitionBy("_block").orderBy(place(2), *keys)
    return dealt.select(*kept, F.floor(F.col("_block") / blocks).cast("int").alias("shard"),
                        (F.get(first_slots, F.col("_block")) + F.row_number().over(again) - 1).cast("long").alias("slot")).withColumnsRenamed(own_names)
