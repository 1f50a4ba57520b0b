"""Keep or reject documents by their text and by what is known of the site they come from.

The text's own evidence is the log-odds of a logistic regression over the words
it holds, their beginnings and a few traits of its form: capitals, symbols and repetition.  It is
fitted on a bounded sample of labelled documents.

The site's evidence comes from all documents.  The mean score of each host is
shrunk towards the mean of everything, and that of each path towards its host,
by as much as the spread between sites suggests (empirical Bayes).  A site with
few documents thus says little, and one with many says what its documents show.
The document's posterior joins both.

Defined results: a null or empty text is judged by its form and its site alone;
a null host or path is a site of its own; labels without a document are not
used; a document with either label missing isn't learned from.  Without labelled documents of
both sorts every document is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltspan.llm.words import (NOT_ALPHANUMERIC, Words, byte_codes, distinct_sorted, hash_beginnings, hash_words,
                                list_column, mix, slices, text_bytes)
from voltspan.session import materialize

#: Labelled documents that the text model is fitted on at most; those of smallest hash are taken.
SAMPLE = 8_000
#: Words also count by their first bytes, which inflected forms and compounds share.
BEGINNINGS = (4, 5)
#: Features are used if they part good from bad documents by so many standard deviations.
SIGNIFICANT = 4.5
STEPS, PENALTY = 400, 1e-4
#: The share of good documents below which a document is rejected.
KEEP = 0.5
#: A site's evidence counts in full only for documents whose text says nothing.
SITE_SHARE = 0.5

_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()?-"]] = True


def _traits(data: np.ndarray, offsets: np.ndarray, words: Words, distinct: Words) -> Words:
    """Three features per document: how much is in capitals, is symbols, and is repeated."""
    def share(mask):
        total = np.concatenate([[0], np.cumsum(mask[data])])
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)
    repeated = 1 - distinct.counts / np.maximum(words.counts, 1)
    bins = [np.digitize(x, cut) for x, cut in (
        (share(_CAPITAL), [0.05, 0.15, 0.3, 0.5]), (share(_SYMBOL), [0.005, 0.02, 0.05, 0.1, 0.2]),
        (repeated, [0.2, 0.4, 0.6, 0.8, 0.95]))]
    hashes = np.stack([mix(np.uint64(1000 * (k + 1)) + b.astype(np.uint64)) for k, b in enumerate(bins)], axis=1)
    return Words(hashes.ravel(), len(bins) * np.arange(len(offsets)))


def feature_sets(column: pa.Array):
    """(first document, past the last, distinct features of each) for slices of a text column."""
    codes = byte_codes(NOT_ALPHANUMERIC)
    data, offsets = text_bytes(column)
    for lo, hi in slices(offsets):
        own = offsets[lo:hi + 1] - offsets[lo]
        part = data[offsets[lo]:offsets[hi]]
        words = hash_words(part, own, codes)
        distinct = distinct_sorted(words)
        sets = [distinct, *(distinct_sorted(hash_beginnings(part, own, codes, n)) for n in BEGINNINGS),
                _traits(part, own, words, distinct)]
        doc = np.concatenate([np.repeat(np.arange(hi - lo), x.counts) for x in sets])
        order = np.argsort(doc, kind="stable")
        yield lo, hi, Words(np.concatenate([x.hashes for x in sets])[order], sum(x.first for x in sets))


class TextModel:
    """Weights of features, in the order of their hashes."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    @classmethod
    def fit(cls, sets: Words, good: np.ndarray) -> "TextModel":
        """Logistic regression by accelerated gradient steps; ``good`` is 0 or 1 for each set."""
        names, column, seen = np.unique(sets.hashes, return_inverse=True, return_counts=True)
        if not len(good) or good.min() == good.max():
            return cls(names[:0], np.zeros(0), 20.0)
        rate = good.mean()
        apart = np.bincount(column, (good - rate)[np.repeat(np.arange(len(good)), sets.counts)], len(names))
        use = np.abs(apart) >= SIGNIFICANT * np.sqrt(seen * rate * (1 - rate))
        row = np.repeat(np.arange(len(good)), sets.counts)[use[column]]
        column = (np.cumsum(use) - 1)[column[use[column]]]
        names, n = names[use], len(good)
        w, b = np.zeros(len(names)), 0.0
        m, v, mb, vb = np.zeros(len(names)), np.zeros(len(names)), 0.0, 0.0
        for t in range(1, STEPS + 1):
            p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], n) + b, -30, 30)))
            g, gb = np.bincount(column, (p - good)[row], len(names)) / n + PENALTY * w, float((p - good).mean())
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            mb, vb = 0.9 * mb + 0.1 * gb, 0.999 * vb + 0.001 * gb * gb
            rate = 0.05 * np.sqrt(1 - 0.999 ** t) / (1 - 0.9 ** t)
            w, b = w - rate * m / (np.sqrt(v) + 1e-8), b - rate * mb / (np.sqrt(vb) + 1e-8)
        return cls(names, w, b)

    def log_odds(self, sets: Words) -> np.ndarray:
        if not len(self.features):
            return np.full(len(sets.first) - 1, self.bias)
        at = np.minimum(np.searchsorted(self.features, sets.hashes), len(self.features) - 1)
        weight = np.where(self.features[at] == sets.hashes, self.weights[at], 0)
        total = np.concatenate([[0], np.cumsum(weight)])
        return total[sets.first[1:]] - total[sets.first[:-1]] + self.bias


def fit_text_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> TextModel:
    """Learn good (quality 1 and toxic 0) from the rest."""
    known = labels.where("quality is not null and toxic is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("good"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample)

    def run(batches):
        for batch in batches:
            for lo, hi, sets in feature_sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo),
                                                  list_column(sets.hashes, sets.first)], ["good", "features"])

    # The sample is bounded, so it can go to every task.
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(known), "doc_id").select(
        "good", "text").mapInArrow(run, "good int, features array<long>").toArrow()
    if not rows.num_rows:
        return TextModel.fit(Words(np.zeros(0, np.uint64), np.zeros(1, np.int64)), np.zeros(0))
    features = rows["features"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(np.array(features.value_lengths()))]).astype(np.int64)
    return TextModel.fit(Words(features.flatten().to_numpy().view(np.uint64), first), rows["good"].to_numpy())


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(total: str, n: str, towards: Column, strength: Column) -> Column:
    return (F.col(total) + strength * towards) / (F.col(n) + strength)


def classify(docs: DataFrame, labels: DataFrame, host: Column, path: Column, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, host, path, text_score, host_score, path_score, score, kept`` for every document."""
    spark: SparkSession = docs.sparkSession
    fitted = fit_text_model(docs, labels, sample)
    shared = spark.sparkContext.broadcast((fitted.features, fitted.weights, fitted.bias))

    def run(batches):
        model = TextModel(*shared.value)
        for batch in batches:
            for lo, hi, sets in feature_sets(batch.column(3)):
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(lo, hi - lo) for k in range(3)), pa.array(model.log_odds(sets))],
                    ["doc_id", "host", "path", "log_odds"])

    name = lambda c: F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), name(host).alias("host"), name(path).alias("path"), "text")
    scored = materialize(spark, rows.mapInArrow(run, "doc_id long, host string, path string, log_odds double")
                         .withColumn("text_score", 1 / (1 + F.exp(-F.col("log_odds")))), "text-scores")
    paths = materialize(spark, scored.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("text_score").alias("good")), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    # The spread of site means beyond what chance gives sets how many documents the prior weighs.
    everything = hosts.agg((F.sum("host_good") / F.sum("host_n")).alias("mean"), F.sum("host_n").alias("total"),
                           F.count("*").alias("sites"),
                           F.sum(F.col("host_good") ** 2 / F.col("host_n")).alias("squares"))
    chance = F.col("mean") * (1 - F.col("mean"))
    between = (F.col("squares") / F.col("total") - F.col("mean") ** 2) - F.col("sites") * chance / F.col("total")
    prior = everything.select(
        F.least(F.greatest(F.col("mean"), F.lit(1e-3)), F.lit(1 - 1e-3)).alias("mean"),
        F.least(F.greatest(chance / F.greatest(between, F.lit(1e-9)), F.lit(2.0)), F.lit(1e6)).alias("strength")).first()
    mean, strength = (F.lit(float(x)) for x in (prior or (0.5, 2.0)))
    sites = paths.join(hosts, "host").withColumn("host_score", _shrunk("host_good", "host_n", mean, strength)).select(
        "host", "path", "host_score", _shrunk("good", "n", F.col("host_score"), strength).alias("path_score"))
    sure = F.least(F.greatest(F.col("path_score"), F.lit(1e-3)), F.lit(1 - 1e-3))
    doubt = 4 * F.col("text_score") * (1 - F.col("text_score"))  # 1 where the text says nothing
    score = 1 / (1 + F.exp(-(F.col("log_odds") + SITE_SHARE * doubt * (_logit(sure) - _logit(mean)))))
    plain = lambda c: F.when(F.col(c) != "", F.substr(c, F.lit(2))).alias(c)
    return scored.join(sites, ["host", "path"]).withColumn("score", score).select(
        "doc_id", plain("host"), plain("path"), "text_score", "host_score", "path_score", "score",
        (F.col("score") >= KEEP).alias("kept"))


__all__ = ["TextModel", "classify", "feature_sets", "fit_text_model"]
