"""Other numbers for people's ids, the same wherever an id occurs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = (1, 2, 3, 4)
_HALF_BITS = 31
_HALF = (1 << _HALF_BITS) - 1
_WHOLE = (1 << 2 * _HALF_BITS) - 1


def _scramble(left: Column, right: Column, key: str, rounds: Sequence[int]) -> Column:
    """A Feistel network: swapping its halves and running the rounds backwards undoes it."""

    def step(halves: Column, nth: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), nth, halves["right"]), 256)
        mask = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").bitwiseAND(F.lit(_HALF).cast("long"))
        return F.struct(halves["right"].alias("left"), halves["left"].bitwiseXOR(mask).alias("right"))

    return F.aggregate(F.array(*[F.lit(n) for n in rounds]), F.struct(left.alias("left"), right.alias("right")), step)


def pseudonymous_id(number: Column, key: str) -> Column:
    """Another long for each long: no two get the same one, and none keeps its own.

    Every id is scrambled with ``key``, one bit is flipped, and the scrambling
    is undone.  So equal ids agree in all tables without a mapping to join, and
    only the key's holder can tell the old ids.  NULL stays NULL, and ids that
    aren't negative stay so.
    """
    low = number.bitwiseAND(F.lit(_WHOLE))
    there = _scramble(F.shiftright(low, _HALF_BITS), low.bitwiseAND(F.lit(_HALF).cast("long")), key, _ROUNDS)
    back = _scramble(there["right"].bitwiseXOR(F.lit(1).cast("long")), there["left"], key, _ROUNDS[::-1])
    return (number.bitwiseAND(F.lit(~_WHOLE)).bitwiseOR(F.shiftleft(back["right"], _HALF_BITS)).bitwiseOR(back["left"]))
