"""Byte-level context-tree weighting, implemented as aggregations and joins on a table of counts.

Based on Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method: Basic Properties"
(1995). A byte is modelled as eight binary decisions. Each decision, identified by the byte's bit
prefix, has a tree that branches on the preceding bytes. A node's weighted probability is the mean of
its own Krichevsky-Trofimov estimate and the product over its children. This depends only on counts,
not on data order, so the trees are built level by level. No group exceeds 256 rows.

An n-gram is packed into an integer with the predicted byte lowest, followed by its context from the
nearest byte to the farthest. Node IDs use the same layout, with the decision in place of the
predicted byte.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DEPTH = 6


def compute_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``bits``, the code length of each n-gram's last byte, from ``key`` and its ``trained`` count.

    A decision's probability is the ratio of the root's weighted probability with and without that
    decision appended to the training data. N-grams unseen in training are scored too.
    """
    by_context = ngrams.withColumn("context", F.shiftright("key", 8)).repartition(
        "context"
    )
    levels = [_build_leaf_nodes(by_context)]
    for context_length in reversed(range(depth)):
        levels.append(_build_parent_nodes(levels[-1], context_length))

    mixed = _mix_estimates(
        levels.pop().withColumns({"p_one": F.lit(0.0), "rest": F.lit(1.0)})
    )
    for context_length, nodes in enumerate(reversed(levels)):
        parents = mixed.withColumnRenamed("node", "parent")
        mixed = _mix_estimates(
            nodes.withColumn("parent", _ancestor_node(context_length)).join(
                parents, "parent", "left"
            )
        )

    entries = F.collect_list(F.struct(F.col("node").bitwiseAND(255), "p_one"))
    contexts = mixed.groupBy(F.shiftright("node", 8).alias("context"))
    predictions = contexts.agg(F.map_from_entries(entries).alias("p_one"))
    bit_probs = [
        F.abs(1 - _bit_at(position) - F.col("p_one")[_bit_prefix(position)])
        for position in range(8)
    ]
    bits = (-F.log2(reduce(mul, bit_probs))).alias("bits")
    return by_context.join(predictions, "context", "left").select(*ngrams.columns, bits)


def _bit_prefix(position: int) -> Column:
    """Return the predicted byte's first ``position`` bits, prefixed with a 1 bit."""
    return F.shiftright(F.col("key").bitwiseAND(255) + 256, 8 - position)


def _bit_at(position: int) -> Column:
    return F.shiftright("key", 7 - position).bitwiseAND(1)


def _ancestor_node(context_length: int) -> Column:
    """Return the node ID for the same decision with only the nearest ``context_length`` bytes."""
    return F.col("node").bitwiseAND(256 ** (context_length + 1) - 1)


def _build_leaf_nodes(ngrams: DataFrame) -> DataFrame:
    decision_structs = [
        F.struct(_bit_prefix(n).alias("decision"), _bit_at(n).alias("bit"))
        for n in range(8)
    ]
    decisions = ngrams.select(
        "context", "trained", F.inline(F.array(*decision_structs))
    )
    bit_counts = decisions.groupBy("context", "decision").agg(
        F.expr("sum(trained * (1 - bit)) AS zeros"),
        F.expr("sum(trained * bit) AS ones"),
    )
    return bit_counts.select(
        F.expr("context * 256 + decision AS node"),
        "zeros",
        "ones",
        _log_kt_estimate().alias("log_weighted"),
        F.lit(1.0).alias("weight"),
    )


def _build_parent_nodes(children: DataFrame, context_length: int) -> DataFrame:
    """Aggregate nodes into their parents. ``weight`` is the posterior that no longer context matters."""
    totals = children.groupBy(_ancestor_node(context_length).alias("node")).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("split"),
    )
    return totals.withColumn("own", _log_kt_estimate()).selectExpr(
        "node",
        "zeros",
        "ones",
        "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS log_weighted",
        "1 / (1 + exp(split - own)) AS weight",
    )


def _mix_estimates(nodes: DataFrame) -> DataFrame:
    """Mix in each node's estimate top-down, scaled by ``weight`` and the remaining mass ``rest``."""
    return nodes.selectExpr(
        "node",
        "p_one + rest * weight * (ones + 0.5D) / (zeros + ones + 1) AS p_one",
        "rest * (1 - weight) AS rest",
    )


def _log_kt_estimate() -> Column:
    """Return the Krichevsky-Trofimov log probability for the ``zeros`` and ``ones`` counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_denominator = _log_gamma(zeros + ones + 1.0) + math.log(math.pi)
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - log_denominator


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 6``, accurate to nine decimal places."""
    z = x + 6
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (z * z)) / (z * z)) / z
    rising_factorial = reduce(mul, (x + offset for offset in range(6)))
    return (
        (z - 0.5) * F.ln(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.ln(rising_factorial)
    )
