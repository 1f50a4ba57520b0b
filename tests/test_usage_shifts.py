"""Shifts of level: planted ones are found where they are, and steady or short series give none."""

import datetime as dt
import random
import statistics

from voltspan.operators.usage_shifts import usage_shifts

FIRST = dt.date(2024, 1, 1)


def _shifts(spark, series):
    rows = [(meter, FIRST + dt.timedelta(i), float(x)) for meter, levels in series.items() for i, x in enumerate(levels)
            if x is not None]
    found = usage_shifts(spark.createDataFrame(rows, "meter_id long, local_date date, level double")).collect()
    return {(r.meter_id, (r.day - FIRST).days): (r.level_before, r.level_after) for r in found}


def test_planted_shifts_are_found_and_noise_is_not(spark):
    draw = random.Random(4)
    noise = lambda n, level: [level * draw.uniform(0.7, 1.3) for _ in range(n)]
    series = {i: noise(40 + i, 1) + noise(40, 3 if i % 2 else 0.3) for i in range(30)}
    series |= {100 + i: noise(80, 1) for i in range(30)}
    found = _shifts(spark, series)
    assert all(any(abs(day - 40 - i) <= 1 for meter, day in found if meter == i) for i in range(30))
    assert not [key for key in found if key[0] >= 100] and len(found) == 30
    for (meter, day), levels in found.items():
        values = series[meter]
        assert levels == (statistics.median(values[day - 14:day]), statistics.median(values[day:day + 14]))


def test_odd_series(spark):
    found = _shifts(spark, {
        1: [1] * 14 + [5] * 13, 2: [0] * 28, 3: [-1] * 14 + [2] * 14, 4: [1] * 14 + [None] * 9 + [4] * 14,
        5: [1] * 20 + [3] * 20 + [9] * 20, 6: [-3] * 14 + [-1] * 14})
    assert sorted(found) == [(3, 14), (4, 23), (5, 20), (5, 40)]
