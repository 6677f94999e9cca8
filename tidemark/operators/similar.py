"""Similarity join of short texts by the character trigrams they share.

Two texts whose trigram sets have a Jaccard similarity of at least t must share one of the rarest
trigrams of each: all but t of its set may be missing from the other. So only texts that meet in
such a rare trigram are compared, and very common trigrams bring nobody together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized(text: Column) -> Column:
    """Lower case, without outer white space and with single spaces inside; blank text becomes NULL."""
    clean = F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
    return F.when(clean != "", clean)


def trigrams(text: Column) -> Column:
    """The distinct runs of three characters; a shorter text is its own only run."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda k: F.substring(text, k, F.lit(3))))


def similar_texts(texts: DataFrame, column: str, percent: int) -> DataFrame:
    """Pairs of different texts ``a`` < ``b`` with at least ``percent`` percent of their trigrams in common.

    ``similarity`` is the share of the trigrams of either text that both have. ``texts`` holds
    each text once, without NULL.
    """
    sets = texts.select(F.col(column).alias("text"), trigrams(F.col(column)).alias("grams"))
    common = sets.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    ranked = sets.select("text", F.explode("grams").alias("gram")).join(common, "gram").groupBy("text").agg(F.transform(F.array_sort(F.collect_list(F.struct("count", "gram"))), lambda x: x["gram"]).alias("grams"))
    size = F.size("grams")
    rare = F.slice("grams", 1, size - F.ceil(size * percent / 100).cast("int") + 1)
    keyed = ranked.select("text", size.alias("size"), F.explode(rare).alias("gram"))
    a = keyed.select("gram", F.col("text").alias("a"), F.col("size").alias("size_a"))
    b = keyed.select("gram", F.col("text").alias("b"), F.col("size").alias("size_b"))
    alike = (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")) & (F.col("a") < F.col("b"))
    pairs = a.join(b, "gram").where(alike).select("a", "b").distinct()
    both = F.size(F.array_intersect(trigrams(F.col("a")), trigrams(F.col("b"))))
    either = F.size(F.array_union(trigrams(F.col("a")), trigrams(F.col("b"))))
    return pairs.withColumns({"both": both, "either": either}).where(100 * F.col("both") >= percent * F.col("either")).select("a", "b", (F.col("both") / F.col("either")).alias("similarity"))
