"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over byte n-gram counts.

A byte is encoded as eight binary decisions. Each decision, identified by the preceding bits of the
same byte (its *path*), has a tree of contexts: empty, the previous byte, the previous two, and so
on. A node holds the Krichevsky-Trofimov (KT) probability of the bits that followed its context. Its
weighted probability is the average of that and the product of its children's weighted
probabilities, so the root is a mixture over all prunings of the tree. Both probabilities depend
only on counts, so each level can be built with a single aggregation.

The ``gram`` column packs an n-gram (a context and the next byte) into one big-endian integer.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.frames import stored


def compute_ngram_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``(gram, log10)``: the last byte's log probability given ``depth`` bytes of context.

    ``counts`` has one ``(gram, count)`` row per n-gram in the training text. To score unseen
    n-grams, include them with a count of 0. There are no hot keys, since a node has at most 256
    children or next bytes.
    """
    ngrams = counts.withColumn("context", F.shiftright("gram", 8))
    decision_structs = [
        F.struct(path.alias("path"), bit.alias("bit")) for path, bit in _bit_decisions()
    ]
    decisions = ngrams.select("context", "count", F.inline(F.array(*decision_structs)))
    leaves = decisions.groupBy("context", "path").agg(
        F.sum(F.col("count") * (1 - F.col("bit"))).alias("zeros"),
        F.sum(F.col("count") * F.col("bit")).alias("ones"),
    )
    levels = [
        _with_weighted_probabilities(
            stored(leaves, "context-leaves").withColumn("log_split", _log_kt())
        )
    ]
    for length in reversed(range(depth)):
        parents = levels[-1].groupBy(_context_suffix(length).alias("context"), "path")
        sums = [F.sum(name).alias(name) for name in ("zeros", "ones")]
        nodes = parents.agg(*sums, F.sum("log_weighted").alias("log_split"))
        levels.append(stored(_with_weighted_probabilities(nodes), "context-nodes"))

    probs_by_path = F.map_from_entries(
        F.collect_list(F.struct("path", F.array("zero", "one")))
    )
    context_probs = (
        _mix_from_root(levels[::-1])
        .groupBy("context")
        .agg(probs_by_path.alias("chances"))
    )
    log10_prob = sum(
        F.log10(F.col("chances")[path][bit]) for path, bit in _bit_decisions()
    )
    return ngrams.join(context_probs, "context").select(
        "gram", log10_prob.alias("log10")
    )


def _bit_decisions() -> list[tuple[Column, Column]]:
    """Return the last byte's eight ``(path, bit)`` pairs. A leading 1 bit encodes path length."""
    prefixed_byte = F.col("gram").bitwiseAND(255).cast("int") + 256
    return [
        (
            F.shiftright(prefixed_byte, shift + 1),
            F.shiftright(prefixed_byte, shift).bitwiseAND(1),
        )
        for shift in range(8)
    ]


def _with_weighted_probabilities(nodes: DataFrame) -> DataFrame:
    """Add ``log_weighted`` and ``log_odds``, the log odds that a node is a leaf versus a split."""
    nodes_with_odds = nodes.withColumn("log_odds", _log_kt() - F.col("log_split"))
    softplus = F.greatest("log_odds", F.lit(0.0)) + F.log1p(F.exp(-F.abs("log_odds")))
    return nodes_with_odds.withColumn(
        "log_weighted", F.col("log_split") + softplus - math.log(2)
    )


def _mix_from_root(levels: list[DataFrame]) -> DataFrame:
    """Compute the bit probabilities ``zero`` and ``one`` for each node at maximum depth.

    From the root down, each node's KT estimate receives its posterior share of the weight not
    assigned to shorter contexts. The deepest node receives all remaining weight.
    """
    mixture = None
    for length, nodes in enumerate(levels):
        if mixture is None:
            current_level = nodes.withColumns(
                {"zero": F.lit(0.0), "one": F.lit(0.0), "left": F.lit(1.0)}
            )
        else:
            parents = mixture.withColumnRenamed("context", "parent")
            current_level = nodes.withColumn("parent", _context_suffix(length - 1))
            current_level = current_level.join(parents, ["parent", "path"])
        leaf_prob = (
            1.0 if length == len(levels) - 1 else 1 / (1 + F.exp(-F.col("log_odds")))
        )
        weight_per_count = (
            F.col("left") * leaf_prob / (F.col("zeros") + F.col("ones") + 1)
        )
        mixture = current_level.select(
            "context",
            "path",
            (F.col("zero") + weight_per_count * (F.col("zeros") + 0.5)).alias("zero"),
            (F.col("one") + weight_per_count * (F.col("ones") + 0.5)).alias("one"),
            (F.col("left") / (1 + F.exp("log_odds"))).alias("left"),
        )
    return mixture


def _context_suffix(length: int) -> Column:
    return F.col("context").bitwiseAND(256**length - 1)


def _log_kt() -> Column:
    """Return the natural log of a sequence's KT probability from its ``zeros`` and ``ones`` counts."""
    zeros = F.col("zeros").cast("double")
    ones = F.col("ones").cast("double")
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 8``, accurate to 11 decimal places."""
    y = x + 8
    y_squared = y * y
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * y_squared)) / y_squared) / y_squared
    ) / y
    rising_factorial = reduce(mul, [x + i for i in range(8)])
    return (
        (y - 0.5) * F.log(y)
        - y
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
