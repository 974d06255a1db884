"""Pseudorandom permutations of 0 .. n-1, computed for one index at a time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 4


def permuted(index: Column, size: Column, seed: Column | int) -> Column:
    """The place of ``index`` in a permutation of ``0 .. size-1`` chosen by ``seed``.

    A Feistel network over the grid of a x b cells with ``a = ceil(sqrt(size))``
    and ``b = ceil(size / a)``: each round adds a hash of one coordinate to the
    other, which can be undone, so the cells are permuted.  Fewer than ``a``
    cells lie outside the range; an index that lands there walks on along its
    cycle until it is inside.  Sixteen further steps always suffice for up to
    256 numbers; beyond that a longer walk has a chance below 1e-19.
    """
    seed = F.lit(seed) if isinstance(seed, int) else seed
    side = F.ceil(F.sqrt(size.cast("double"))).cast("bigint")
    width = F.greatest(F.lit(1), side)
    height = F.greatest(F.lit(1), F.ceil(size / width).cast("bigint"))

    def step(place: Column) -> Column:
        x, y = F.pmod(place, width), F.floor(place / width).cast("bigint")
        for r in range(ROUNDS):
            if r % 2:
                y = F.pmod(y + F.pmod(F.xxhash64(F.lit(r), seed, x), height), height)
            else:
                x = F.pmod(x + F.pmod(F.xxhash64(F.lit(r), seed, y), width), width)
        return y * width + x

    return F.aggregate(F.array_repeat(F.lit(0), 17), F.lit(-1).cast("bigint"), lambda at, _: F.when(
        at < 0, step(index.cast("bigint"))).when(at >= size, step(at)).otherwise(at))
