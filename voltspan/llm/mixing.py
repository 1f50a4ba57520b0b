"""Mix sources to target weights by weighted sampling without replacement.

Every source gets a target number of words.  A target that exceeds the source
is met by whole passes over it (epochs) first; what remains is a weighted
sample: each document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis), and the source is taken in order of the keys up to
the budget.  The keys come from a hash of the document's id, so reruns agree.

The running total needs no sort of a whole source.  Keys are dealt into fixed
ranges whose sums are added up per source, and only documents of one range are
put in order together, however large the source is.

Defined results: null and empty texts have no words and are never taken; a null
source is a source of its own and comes last; of documents with equal keys the
smaller id comes first; a missing quality counts as the lowest one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltspan.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3
WEIGHTS = (1, 2, 3)
#: Quality weights are held in this range, so that the key ranges stay even.
QUALITY = (0.25, 1.0)
RANGES = 4096


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def plain_share(text: str = "text") -> Column:
    """The share of a text's characters that aren't markup symbols, as a simple quality weight."""
    marks = "|*#$%&!<>{}\\"
    return F.length(F.translate(F.col(text), marks, "")) / F.greatest(F.length(text), F.lit(1))


def source_targets(sized: DataFrame) -> DataFrame:
    """``source, source_size, target``: words to take from each source (``""`` is the null source).

    Sources in order of their names weigh 1, 2, 3 and so on again, and share all words by weight.
    A target stops at three times its source; the others share what is left over.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source") == "", "source")) - 1
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), turn % len(WEIGHTS)))
    most = MOST_EPOCHS * F.col("source_size")
    order = Window.orderBy(most / F.col("weight"), "source")
    up_to, everything = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy(F.lit(0))
    # Sources that are full come first in this order.  With those before a source full, the others
    # take "level" words for each unit of weight; the highest level is the final one.
    level = (F.sum("source_size").over(everything) - F.sum(most).over(up_to) + most) / (
        F.sum("weight").over(everything) - F.sum("weight").over(up_to) + F.col("weight"))
    return sources.withColumn("level", level).select(
        "source", "source_size",
        F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, quality: Column | None = None, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for every document of ``docs``.

    ``copies`` says how often the mix holds the document, ``taken`` how many words that makes.
    """
    spark = docs.sparkSession
    low, high = QUALITY
    weight = F.least(F.greatest(F.coalesce(quality if quality is not None else plain_share(), F.lit(low)),
                                F.lit(low)), F.lit(high))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    sized = materialize(spark, docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"),
        word_count().alias("size"),
        (-F.log(uniform) / weight).alias("key")), "sizes")
    sized = sized.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * RANGES))
    sums = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.withColumn("before", F.sum("words").over(running) - F.col("words"))
    rows = sized.join(sums.join(source_targets(sized), "source"), ["source", "range"])
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budget = F.col("target") - F.col("epochs") * F.col("source_size")
    end = F.col("before") + F.sum("size").over(inside)
    return rows.withColumn("epochs", epochs).withColumn("end", end).withColumn(
        "copies", F.when(F.col("size") == 0, 0).otherwise(
            F.col("epochs") + (F.col("end") - F.col("size") / 2 <= budget).cast("long")).cast("long")).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


__all__ = ["mix_sources", "plain_share", "source_targets", "word_count"]
