"""Groups of load shapes: planted shapes are recovered, whatever the meters' size."""

import math
import random

from voltspan.operators.load_shapes import load_shape_groups, load_shapes


def _profile(spark, loads):
    rows = [(meter, ("weekday", "weekend")[i // 24], i % 24, float(x)) for meter, hours in loads.items()
            for i, x in enumerate(hours) if x is not None]
    return spark.createDataFrame(rows, "meter_id long, day_kind string, hour int, mean_kwh double")


def test_planted_shapes_are_recovered(spark):
    draw = random.Random(6)
    kinds = {k: [1 + 5 * (abs(h % 24 - 5 * k) < 3) for h in range(48)] for k in range(1, 5)}
    member = {i: next(k for k in kinds if i < (40, 70, 90, 100)[k - 1]) for i in range(100)}
    loads = {i: [size * x * draw.uniform(0.9, 1.1) for x in kinds[k]] for i, k in member.items() for size in [draw.choice([0.1, 1, 90])]}
    loads |= {200: [0] * 48, 201: [1] * 47 + [None]}
    groups, centres = load_shape_groups(load_shapes(_profile(spark, loads)))
    found = {r.meter_id: (r.group_no, r.distance) for r in groups.collect()}
    assert {i: found[i][0] for i in member} == member and found[200] == found[201] == (None, None)
    again, _ = load_shape_groups(load_shapes(_profile(spark, {i: [3 * x for x in v if x is not None] for i, v in loads.items()})))
    assert {r.meter_id: r.group_no for r in again.collect()} == {i: g for i, (g, _) in found.items()}
    centre = {r.group_no: r.centre for r in centres.collect()}
    for i, k in member.items():
        length = math.hypot(*loads[i])
        assert math.isclose(math.dist([x / length for x in loads[i]], centre[k]), found[i][1], abs_tol=1e-12)
    assert [r.meters for r in centres.orderBy("group_no").collect()] == [40, 30, 20, 10]


def test_fewer_shapes_than_groups(spark):
    flat, steep = [1] * 48, [1 + h for h in range(48)]
    for loads, expected in (({}, {}), ({1: flat}, {1: 1}), ({1: flat, 2: flat, 3: steep}, {1: 1, 2: 1, 3: 2})):
        groups, centres = load_shape_groups(load_shapes(_profile(spark, loads)))
        assert {r.meter_id: r.group_no for r in groups.collect()} == expected
        assert centres.count() == len(set(expected.values()))


def test_steps_run_few_tasks(spark):
    """Each of many steps runs a task for each partition, however small the table is."""
    loads = {i: [1 + (h % (i % 7 + 2)) for h in range(48)] for i in range(50)}
    shapes = load_shapes(_profile(spark, loads)).cache()
    shapes.count()
    kept = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    context = spark.sparkContext
    context.setJobGroup("load shapes", "")
    try:
        load_shape_groups(shapes)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for key, value in kept.items():
            spark.conf.set(key, value)
    tracker = context.statusTracker()
    jobs = [tracker.getJobInfo(i) for i in tracker.getJobIdsForGroup("load shapes")]
    stages = [tracker.getStageInfo(i) for job in jobs if job for i in job.stageIds]
    assert 0 < sum(stage.numTasks for stage in stages if stage) < 3000
