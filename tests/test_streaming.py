"""Streaming jobs: exactly-once landing, restarts, and views equal to the batch results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests import fixtures as fx
from voltspan.operators import readings as rd
from voltspan.plans import merge
from voltspan.sources.exports import current_export_rows


def _landing(day, kwh, landed, hours=range(24), meter_id=1):
    return ([(w, kwh) for w in fx.hourly(day, hours)], meter_id,
            dt.datetime(*landed, tzinfo=dt.timezone.utc))


# Arrivals in landing order: a second download, a file landing again with
# fewer rows, a file landing months late, and an exact repeat of a landing.
ARRIVALS = [
    _landing(dt.date(2024, 1, 8), 1, (2024, 1, 9, 3)),
    _landing(dt.date(2024, 1, 9), 2, (2024, 1, 10, 3)),
    _landing(dt.date(2024, 1, 10), 3, (2024, 1, 11, 3), meter_id=2),
    _landing(dt.date(2024, 1, 9), 5, (2024, 1, 12, 3), hours=range(12)),
    _landing(dt.date(2024, 1, 7), 7, (2024, 3, 1, 3)),
    _landing(dt.date(2024, 1, 7), 7, (2024, 3, 1, 3)),
]


def _write_arrivals(spark, folder, arrivals):
    """Place each arrival as one Parquet file in ``folder``, modification times in order."""
    os.makedirs(folder, exist_ok=True)
    for i, (readings, meter_id, landed) in enumerate(arrivals):
        target = f"{folder}/part-{i:03d}.parquet"
        if os.path.exists(target):
            continue
        stage = f"{folder}-stage/{i:03d}"
        rows = fx.export_rows(spark, readings, meter_id=meter_id, landed_at=landed)
        rows.coalesce(1).write.parquet(stage)
        name = next(n for n in os.listdir(stage) if n.endswith(".parquet"))
        os.replace(f"{stage}/{name}", target)
        stamp = 1_700_000_000 + 10 * i
        os.utime(f"{folder}/part-{i:03d}.parquet", (stamp, stamp))


def _all_rows(spark, arrivals):
    out = None
    for readings, meter_id, landed in arrivals:
        rows = fx.export_rows(spark, readings, meter_id=meter_id, landed_at=landed)
        out = rows if out is None else out.unionByName(rows)
    return out


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def _split_and_emptied(spark):
    """Arriving parts, made up for the test: one landing in two parts, one file landing again unreadable.

    The split landing is an autumn day whose repeated hour can only be placed with both parts.
    """
    utc = dt.timezone.utc
    autumn = fx.export_rows(spark, [(w, 1) for w in fx.hourly(dt.date(2024, 4, 7))], meter_id=1,
                            landed_at=dt.datetime(2024, 4, 8, 3, tzinfo=utc))
    twice = autumn.where("row_no = 3").withColumn("row_no", F.lit(30).cast("long"))
    first = fx.export_rows(spark, [(w, 2) for w in fx.hourly(dt.date(2024, 4, 8))], meter_id=1,
                           landed_at=dt.datetime(2024, 4, 9, 3, tzinfo=utc))
    again = first.withColumns({"usage": F.lit("n/a"), "landed_at": F.col("landed_at") + F.expr("interval 1 day")})
    return [autumn.where("row_no <= 12"), autumn.where("row_no > 12").unionByName(twice), first, again]


def test_merge_puts_split_landings_together(spark, tmp_path):
    parts = _split_and_emptied(spark)
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    want = rd.parse_readings(current_export_rows(everything))
    for order in ([0, 1, 2, 3], [3, 1, 2, 0, 1]):
        store = str(tmp_path / "-".join(map(str, order)))
        for i in order:
            merge.merge_export_batch(parts[i], store, i)
        assert _sorted(merge.merged_readings(spark, store)) == _sorted(want)
        assert merge.merged_quarantine(spark, store).count() == rd.reject_bad_rows(current_export_rows(everything)).count()


def test_merge_is_order_and_rerun_independent(spark, tmp_path):
    rows = _all_rows(spark, ARRIVALS).withColumn("_b", F.month("landed_at"))
    store = str(tmp_path / "store")
    for batch_id in [3, 1, 1, 2]:
        merge.merge_export_batch(rows.where(F.col("_b") == batch_id).drop("_b"), store, batch_id)
    got = merge.merged_readings(spark, store)
    want = rd.parse_readings(current_export_rows(rows.drop("_b")))
    assert _sorted(got) == _sorted(want)


def _csv_file(folder, day, kwh):
    os.makedirs(folder, exist_ok=True)
    lines = ["date,usage"] + [f"{fx.export_text(w)},{kwh} kWh" for w in fx.hourly(day)]
    with open(os.path.join(folder, fx.file_name(day)), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
