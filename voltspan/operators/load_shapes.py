"""Groups of meters with alike daily loads, whatever their size.

A meter's shape is its average load by hour of day, on weekdays and at weekends,
scaled to length one.  Spark's k-means groups the shapes.  It can end in a poor
grouping from an unlucky start, so it runs from several fixed starts and the
grouping with the smallest sum of squared distances counts.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUPS = 4
STARTS = 8
#: Hours of a weekday and of a weekend day.
HOURS = 48
#: Shapes in one task, about 20 MB.
METERS_A_TASK = 50_000


def load_shapes(profile: DataFrame) -> DataFrame:
    """``meter_id, shape`` from hourly load profiles; null where an hour is missing or all are zero."""
    hours = F.array_sort(F.collect_list(F.struct("day_kind", "hour", "mean_kwh")))
    loads = profile.groupBy("meter_id").agg(F.transform(hours, lambda h: h["mean_kwh"]).alias("loads"))
    length = F.sqrt(F.aggregate("loads", F.lit(0.0), lambda total, x: total + x * x))
    return loads.withColumn("length", length).select("meter_id", F.when(
        (F.size("loads") == HOURS) & (F.col("length") > 0),
        F.transform("loads", lambda x: x / F.col("length"))).alias("shape"))


def _distance(shape, centre):
    return F.sqrt(F.aggregate(F.zip_with(shape, centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda t, x: t + x))


def load_shape_groups(shapes: DataFrame, groups: int = GROUPS) -> tuple[DataFrame, DataFrame]:
    """``meter_id, group_no, distance`` of every meter, and ``group_no, meters, centre``.

    Groups count from 1 by falling number of meters.  Meters without a shape belong to none.  The
    centres, a fixed number of values, are all that reaches the driver.
    """
    spark = shapes.sparkSession
    shaped = shapes.where("shape is not null")
    # Every step of every start runs a task for each partition, so these follow the number of meters.
    # A fixed order within fixed partitions makes the starts, and so the result, the same on reruns.
    points = shaped.repartition(1 + shaped.count() // METERS_A_TASK, "meter_id").sortWithinPartitions("meter_id").withColumn(
        "features", array_to_vector("shape")).persist()
    distinct = points.select("shape").distinct().limit(groups).count()
    centres = []
    if distinct > 1:
        models = [KMeans(k=distinct, seed=seed, maxIter=200, tol=0.0).fit(points) for seed in range(STARTS)]
        centres = [c.tolist() for c in min(models, key=lambda model: model.summary.trainingCost).clusterCenters()]
    elif distinct:
        centres = [list(points.first().shape)]
    if not centres:
        points.unpersist()
        return (shapes.select("meter_id", F.lit(None).cast("int").alias("group_no"), F.lit(None).cast("double").alias("distance")),
                spark.createDataFrame([], "group_no int, meters long, centre array<double>"))
    nearest = F.array_min(F.array(*(F.struct(_distance(F.col("shape"), F.array(*map(F.lit, c))).alias("distance"),
                                             F.lit(i).alias("i")) for i, c in enumerate(centres))))
    sizes = {r.i: r.n for r in points.select(nearest["i"].alias("i")).groupBy("i").agg(F.count("*").alias("n")).collect()}
    points.unpersist()
    order = sorted(range(len(centres)), key=lambda i: (-sizes.get(i, 0), centres[i]))
    number = F.array(*(F.lit(order.index(i) + 1) for i in range(len(centres))))
    found = shapes.withColumn("nearest", F.when(F.col("shape").isNotNull(), nearest)).select(
        "meter_id", F.get(number, F.col("nearest.i")).alias("group_no"), F.col("nearest.distance").alias("distance"))
    rows = [(n, sizes.get(i, 0), centres[i]) for n, i in enumerate(order, 1)]
    return found, spark.createDataFrame(rows, "group_no int, meters long, centre array<double>")
