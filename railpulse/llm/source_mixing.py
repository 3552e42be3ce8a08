"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.storage import stored


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """``source, weight`` with every source weighted by its row count to ``power``.

    1 keeps the shares as they are, 0 gives every source the same share.
    """
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 17) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in random order.

    A source's rate is its target share times all rows over its own rows, so about as
    many rows come out as go in. Each document is repeated a Poisson number of times
    with that mean: a uniform number hashed from the seed and ``doc_id`` is looked up
    in the source's cumulative distribution, so a task that runs again repeats the
    same rows. Returns the columns of ``docs`` and ``copy`` (from 1; an existing
    column of that name is replaced), dealt over partitions and sorted by a hash.

    ``weights`` holds ``source, weight``, one row a source; a null source is a source
    of its own. Sources without a positive weight get no rows, and an empty table
    stays empty. Rows that share a ``doc_id`` are repeated equally often.
    """
    distributions = stored(_distributions(docs, weights))
    rows = docs.drop("copy").select(F.struct("*").alias("doc"))
    joined = rows.join(distributions, F.col("doc.source").eqNullSafe(F.col("mixed_source")))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id"), 11) * F.lit(2.0**-53)
    copies = F.size(F.filter("cumulative", lambda c: c <= uniform))
    order = F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy")
    return (
        joined.select("doc", copies.alias("copies"))
        .where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .repartition(order)
        .sortWithinPartitions(order)
        .select("doc.*", "copy")
    )


def _distributions(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Per source the cumulative Poisson probabilities of 0, 1, 2, ... copies."""
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    wanted = weights.where("weight > 0").select(F.col("source").alias("mixed_source"), "weight")
    present = counts.join(wanted, F.col("source").eqNullSafe(F.col("mixed_source")))
    # Shares are taken among the sources that have rows, of all the rows there are.
    totals = present.agg(F.sum("weight").alias("weights")).crossJoin(counts.agg(F.sum("n").alias("rows")))
    rate = F.col("weight") / F.col("weights") * F.col("rows") / F.col("n")
    rates = present.crossJoin(totals).select("mixed_source", rate.alias("rate"))
    # Twelve standard deviations past the mean leave nothing that a double can tell from 1.
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20)
    terms = rates.select("mixed_source", "rate", F.explode(F.sequence(F.lit(0), most)).alias("k"))
    upward = Window.partitionBy("mixed_source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(upward)
    terms = terms.withColumn("p", F.exp(F.col("k") * F.log("rate") - F.col("rate") - log_factorial))
    terms = terms.withColumn("reached", F.sum("p").over(upward))
    return terms.groupBy("mixed_source").agg(F.sort_array(F.collect_list("reached")).alias("cumulative"))
