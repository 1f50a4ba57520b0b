"""Lists of 64-bit numbers by id, which tasks look up without a join.

The lists are written as arrays to the shared work folder, one group of arrays
for each shard, and mapped into memory by the tasks.  They may be larger than memory.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.llm.shared_arrays import map_array, save_array
from voltspan.session import scratch_path


@dataclass
class SharedLists:
    shards: int
    names: dict[int, list[str]]
    arrays: dict[int, list[np.ndarray]] = field(default_factory=dict)

    def open(self) -> "SharedLists":
        """To be called in the task; a shard's arrays are mapped when first needed."""
        return SharedLists(self.shards, self.names)

    def get(self, key: int) -> np.ndarray:
        shard = key % self.shards
        if shard not in self.arrays:
            self.arrays[shard] = [map_array(name) for name in self.names[shard]]
        ids, first, values = self.arrays[shard]
        at = np.searchsorted(ids, key)
        return values[first[at]:first[at + 1]]


def shared_lists(table: DataFrame) -> SharedLists:
    """The lists of a table with an id and an array, both of type long."""
    spark, (name, values) = table.sparkSession, table.columns
    shards, folder = int(spark.conf.get("spark.sql.shuffle.partitions")), scratch_path(spark, "lists")

    def save(key, table):
        table = table.sort_by("id")
        lists = table["values"]
        first = np.concatenate([[0], np.cumsum([n for c in lists.chunks for n in c.value_lengths().to_pylist()])])
        flat = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in lists.chunks])
        names = [save_array(folder, x) for x in (table["id"].to_numpy(), first.astype(np.int64), flat)]
        return pa.table({"shard": [key[0].as_py()], "names": pa.array([names], pa.list_(pa.string()))})

    rows = table.select(F.col(name).alias("id"), F.col(values).alias("values")).groupBy(
        F.pmod(F.col("id"), F.lit(shards)).cast("long").alias("shard")).applyInArrow(
        save, "shard long, names array<string>")
    return SharedLists(shards, {r.shard: list(r.names) for r in rows.collect()})


__all__ = ["SharedLists", "shared_lists"]
