"""Sets of 64-bit keys that tasks look up without a shuffle of the rows they test.

The keys are written as sorted arrays to the shared work folder, one for each
shard, and mapped into memory by the tasks.  A set may be larger than memory.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.llm.shared_arrays import map_array, save_array
from voltspan.session import scratch_path


def key_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return keys.view(np.int64) % shards


@dataclass
class KeySet:
    shards: int
    names: dict[int, str]
    arrays: dict[int, np.ndarray] = field(default_factory=dict)

    def open(self) -> "KeySet":
        """Map the arrays; to be called in the task."""
        return KeySet(self.shards, self.names, {k: map_array(name) for k, name in self.names.items()})

    def contains(self, keys: np.ndarray) -> np.ndarray:
        keys, found = keys.view(np.uint64), np.zeros(len(keys), bool)
        shard = key_shard(keys, self.shards)
        order = np.argsort(shard, kind="stable")
        edges = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for k, held in self.arrays.items():
            own = order[edges[k]:edges[k + 1]]
            if len(own) and len(held):
                at = np.minimum(np.searchsorted(held, keys[own]), len(held) - 1)
                found[own] = held[at] == keys[own]
        return found

    def rows(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """The rows of a batch whose first column is in the set."""
        ids = batch.column(0)
        return batch.filter(pa.array(self.contains(ids.fill_null(0).to_numpy(zero_copy_only=False))
                                     & np.asarray(ids.is_valid())))


def key_set(ids: DataFrame) -> KeySet:
    """The distinct values of a table with one column of type long."""
    spark, name = ids.sparkSession, ids.columns[0]
    shards, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), scratch_path(spark, "keys")

    def save(key, table):
        keys = np.unique(table["id"].to_numpy().view(np.uint64))
        return pa.table({"shard": [key[0].as_py()], "name": [save_array(folder, keys)]})

    rows = ids.select(F.col(name).alias("id")).where("id is not null").groupBy(
        F.pmod("id", F.lit(shards)).cast("long").alias("shard")).applyInArrow(save, "shard long, name string")
    return KeySet(shards, {r.shard: r.name for r in rows.collect()})


__all__ = ["KeySet", "key_set", "key_shard"]
