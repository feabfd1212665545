"""A Bloom filter on join keys that lets most non-matching rows skip the join's shuffle.

The filter is a table of blocks, each with eight 64-bit words. A key's hash selects one block and
one bit in each of its words. This uses one byte per key, with a false positive rate of about 3%.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope import execution

KEYS_PER_BLOCK = 64

_WORDS = [f"_filter_word_{index}" for index in range(8)]


class KeyFilter:
    """A Bloom filter over the rows of ``keys``, which should be distinct and checkpointed.

    The filter is built only if the key count shows it will be small enough to broadcast.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._blocks = max(1, math.ceil(keys.count() / KEYS_PER_BLOCK))
        self._words = None
        if self._blocks <= execution.MAX_BROADCAST_ROWS:
            words = [F.bit_or(mask).alias(word) for word, mask in self._bits().items()]
            keys_by_block = keys.groupBy(self._block().alias("_filter_block"))
            self._words = execution.checkpoint(keys_by_block.agg(*words))

    def split(
        self, df: DataFrame, bypass: Column | bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and possible matches, without a shuffle.

        Rows satisfying ``bypass`` are treated as possible matches regardless of their key.

        All rows are possible matches if the filter was too large to build, or if the key types in
        ``df`` differ from the filter's, since equal values would then hash differently.
        """
        if (
            self._words is None
            or df.select(*self._keys.columns).dtypes != self._keys.dtypes
        ):
            return df.limit(0), df
        join_condition = self._block() == F.col("_filter_block")
        joined = df.join(F.broadcast(self._words), join_condition, "left")
        bit_checks = (
            F.col(word).bitwiseAND(mask) != 0 for word, mask in self._bits().items()
        )
        may_match = F.coalesce(reduce(and_, bit_checks) | bypass, F.lit(False))
        return tuple(
            joined.filter(condition).select(*df.columns)
            for condition in (~may_match, may_match)
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(*self._keys.columns), F.lit(self._blocks))

    def _bits(self) -> dict[str, Column]:
        """Return the key's single-bit mask for each word, selected by six bits of a second hash."""
        key_hash = F.xxhash64(F.lit("bits"), *self._keys.columns)
        one = F.lit(1).cast("long")
        bit_positions = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(len(_WORDS))
        )
        masks = (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        )
        return dict(zip(_WORDS, masks))
