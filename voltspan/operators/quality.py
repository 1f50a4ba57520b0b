"""Data-quality checks on the hourly series: spine, gaps, duplicates, odd days and files.

A meter's spine is every whole UTC hour from its first to its last valid
reading.  A reading off the whole hour, as from a mistyped year when the zone was
half an hour off, can begin or end a spine but lies on none of its hours.  Gaps and duplicates are found by equi-joins and aggregations keyed
by ``(meter_id, ts_utc)`` or ``(meter_id, local_date)``, never by a window
over a whole meter, so one meter with a very long series cannot overload a
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan import ZONE
from voltspan.functions.localtime import (epoch_micros_ntz, hour_instant, hour_number,
                                           local_day_start_utc, on_whole_hour, utc_to_wall)
from voltspan.operators.joins import DAY_BROADCAST_ROWS, METER_BROADCAST_ROWS, broadcast_if_small

# Spine hours generated per block (one week); blocks are spread over tasks
# before the hours are generated, so a long span is built in parallel.
SPINE_BLOCK_HOURS = 168


def meter_spans(valid: DataFrame) -> DataFrame:
    """First and last instant of each meter's valid readings (partial aggregation)."""
    return valid.groupBy("meter_id").agg(F.min("ts_utc").alias("first_ts"),
                                         F.max("ts_utc").alias("last_ts"))


def instants(valid: DataFrame) -> DataFrame:
    """Distinct ``(meter_id, ts_utc)`` of valid readings with how many readings share each."""
    return valid.groupBy("meter_id", "ts_utc").agg(F.count(F.lit(1)).alias("n_same"))


def hour_spine(valid: DataFrame, zone: str = ZONE, held: DataFrame | None = None) -> DataFrame:
    """Every whole UTC hour from each meter's first to last valid reading, with ``local_ts``.

    ``held`` may pass the :func:`instants` table when the caller has it; the
    bounds are then taken from it instead of another pass over the readings.
    """
    spans = meter_spans(held if held is not None else valid).select(
        "meter_id", hour_number(F.col("first_ts"), up=True).alias("_first"),
        hour_number(F.col("last_ts")).alias("_last")).where("_first <= _last")
    blocks = spans.select("meter_id", "_last", F.explode(
        F.sequence("_first", "_last", F.lit(SPINE_BLOCK_HOURS).cast("bigint"))).alias("_lo"))
    # The zone's offset at both ends of a block: when they agree, the whole
    # week has that offset (clock changes are months apart) and local time
    # is plain arithmetic; only blocks holding a change convert every hour.
    def offset_at(hour):
        return F.timestamp_diff("SECOND", hour_instant(hour), utc_to_wall(hour_instant(hour), zone))

    hi = F.least(F.col("_lo") + (SPINE_BLOCK_HOURS - 1), F.col("_last"))
    blocks = (blocks.repartition("meter_id", "_lo").withColumn("_hi", hi)
              .withColumns({"_off_lo": offset_at(F.col("_lo")), "_off_hi": offset_at(F.col("_hi"))}))
    hours = blocks.select("meter_id", "_off_lo", "_off_hi",
                          F.explode(F.sequence(F.col("_lo"), F.col("_hi"))).alias("_h"))
    ts_utc = hour_instant(F.col("_h"))
    steady = F.col("_off_lo") == F.col("_off_hi")
    local_ts = F.when(steady, F.timestamp_add("SECOND", F.col("_off_lo"), ts_utc)) \
        .otherwise(utc_to_wall(ts_utc, zone))
    return hours.select("meter_id", ts_utc.alias("ts_utc"), local_ts.alias("local_ts"))


def align_to_spine(valid: DataFrame, zone: str = ZONE) -> DataFrame:
    """Readings laid on the hourly spine: gap hours as one empty row, repeats as repeated rows.

    Readings and missing hours together are the aligned series, so readings are not joined to a spine.
    """
    columns = ["meter_id", "ts_utc", "local_ts", "source_file", "row_no", "usage_kwh"]
    return (valid.where(on_whole_hour(F.col("ts_utc"))).select(*columns)
            .unionByName(missing_hours(valid, zone), allowMissingColumns=True))


# Hours per block when finding gaps: one UTC day.
GAP_BLOCK_HOURS = 24


def missing_hours(valid: DataFrame, zone: str = ZONE) -> DataFrame:
    """Spine hours with no valid reading; none before a meter's first or after its last.

    No spine is built.  Readings are grouped by meter and 24-hour block of
    the UTC grid, keeping the hours present as bits of one number, which
    combine map-side.  Each present block then stands for itself and the
    empty ones up to the next, and the hours of each block that are not
    present are missing; full blocks next to each other are dropped first.
    Ordering a meter's blocks takes one row per day at most, so its size
    follows the calendar span, not the number of readings.
    """
    ts = F.col("ts_utc")
    hours = valid.select("meter_id", hour_number(ts).alias("_down"), on_whole_hour(ts).alias("_whole"))
    bit = F.call_function("shiftleft", F.lit(1), F.pmod("_down", F.lit(GAP_BLOCK_HOURS)).cast("int"))
    blocks = (hours.groupBy("meter_id", F.floor(F.col("_down") / GAP_BLOCK_HOURS).alias("_block"))
              .agg(F.coalesce(F.bit_or(F.when(F.col("_whole"), bit)), F.lit(0)).alias("_present"),
                   F.min(F.col("_down") + F.when(F.col("_whole"), 0).otherwise(1)).alias("_lo"),
                   F.max("_down").alias("_hi")))
    meter_w = Window.partitionBy("meter_id")
    blocks = blocks.withColumns({
        "_first": F.min("_lo").over(meter_w),
        "_last": F.max("_hi").over(meter_w),
        "_next_block": F.lead("_block").over(meter_w.orderBy("_block")),
    })
    until = F.coalesce(F.col("_next_block") - 1, F.col("_block"))
    blocks = blocks.where((F.col("_present") != (1 << GAP_BLOCK_HOURS) - 1) | (until > F.col("_block")))
    # Blocks are listed by number first and each is then filled with its hours,
    # so a gap of centuries (a mistyped year) never becomes one array of hours.
    blocks = blocks.withColumn("_empty", F.explode(F.sequence("_block", until)))
    start = F.greatest(F.col("_empty") * GAP_BLOCK_HOURS, F.col("_first"))
    end = F.least(F.col("_empty") * GAP_BLOCK_HOURS + (GAP_BLOCK_HOURS - 1), F.col("_last"))
    gaps = blocks.where(start <= end).select("meter_id", "_block", "_empty", "_present",
                                             F.explode(F.sequence(start, end)).alias("_h"))
    held = F.col("_present").bitwiseAND(
        F.call_function("shiftleft", F.lit(1), F.pmod("_h", F.lit(GAP_BLOCK_HOURS)).cast("int"))) != 0
    ts_utc = hour_instant(F.col("_h"))
    return gaps.where((F.col("_empty") != F.col("_block")) | ~held).select(
        "meter_id", ts_utc.alias("ts_utc"), utc_to_wall(ts_utc, zone).alias("local_ts"))


def _day_key() -> F.Column:
    """One number for a reading's meter and UTC day."""
    return F.xxhash64("meter_id", F.col("ts_utc").cast("date"))


def repeated_days(valid: DataFrame) -> DataFrame:
    """``day_key`` of all meters' UTC days on which readings may share an instant.

    A day's hours are bits of one number, which combine map-side; with more readings
    than hours, some share one or lie off the hour.
    """
    ts = F.col("ts_utc")
    bit = F.when(on_whole_hour(ts), F.call_function("shiftleft", F.lit(1), F.hour(ts)))
    return (valid.groupBy(_day_key().alias("day_key"))
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.bit_or(bit), F.lit(0)).alias("hours"))
            .where(F.col("n") > F.bit_count("hours")).select("day_key"))


def duplicate_readings(valid: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Every valid reading whose instant is shared with another of the same meter, first included.

    ``days`` may pass the written :func:`repeated_days`, so that readings of other days aren't shuffled.
    """
    if days is not None:
        valid = valid.join(broadcast_if_small(days, DAY_BROADCAST_ROWS), _day_key() == F.col("day_key"), "left_semi")
    inst_w = Window.partitionBy("meter_id", "ts_utc")
    return (valid.withColumn("n_same", F.count(F.lit(1)).over(inst_w))
            .where(F.col("n_same") > 1)
            .select("meter_id", "ts_utc", "local_ts", "source_file", "row_no", "usage_kwh",
                    "n_same"))


def irregular_days(daily: DataFrame) -> DataFrame:
    """Meter-days whose count of valid readings is not 24 (repeats counted)."""
    return daily.where(F.col("n_readings") != 24).select("meter_id", "local_date", "n_readings")


def reexported_days(valid: DataFrame) -> DataFrame:
    """Meter-days whose valid readings come from two or more export files."""
    per_file = (valid.groupBy("meter_id", F.col("local_ts").cast("date").alias("local_date"),
                              "source_file")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_file.groupBy("meter_id", "local_date")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_readings"))
            .where(F.col("n_files") >= 2))


def late_landings(valid: DataFrame, zone: str = ZONE, max_hours: float = 48.0) -> DataFrame:
    """Export files that landed more than ``max_hours`` after the end of the local day they cover.

    A file's day is the smallest local date of its valid readings; the day
    ends at local midnight.
    """
    files = (valid.groupBy("meter_id", "source_file")
             .agg(F.min(F.col("local_ts").cast("date")).alias("day"),
                  F.max("landed_at").alias("landed_at")))
    day_end = local_day_start_utc(F.date_add(F.col("day"), 1), zone)
    hours_late = ((F.unix_micros(F.col("landed_at")) - epoch_micros_ntz(day_end)).cast("double")
                  / 3_600_000_000.0)
    return (files.withColumn("hours_late", hours_late)
            .where(F.col("hours_late") > max_hours)
            .select("meter_id", "source_file", "day", "landed_at", "hours_late"))


def unregistered(rows: DataFrame, meters: DataFrame) -> DataFrame:
    """Rows of meters missing from the registry."""
    return rows.join(broadcast_if_small(meters.select("meter_id"), METER_BROADCAST_ROWS), "meter_id", "left_anti")


def orphan_meter_rows(current: DataFrame, meters: DataFrame) -> DataFrame:
    """Export rows of meters missing from the registry, counted per meter and account.

    Rows are first counted per file, so the anti-join sees one row per file.
    """
    per_file = (current.groupBy("meter_id", "account_id", "source_file")
                .agg(F.count(F.lit(1)).alias("n")))
    return (unregistered(per_file, meters).groupBy("meter_id", "account_id")
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files")))


def meter_quality_summary(classified: DataFrame) -> DataFrame:
    """One data-quality line per meter with export rows.

    The classified rows are counted once per ``(meter_id, ts_utc, local
    date, valid)``; every figure is then derived from that small table.
    Spine and gap counts follow from the series bounds and the distinct
    instants, so no spine is generated: ``spine_hours`` is the hours from
    first to last reading inclusive and ``missing_hours`` is that minus the
    distinct valid instants.
    """
    base = (classified.groupBy("meter_id", "ts_utc",
                               F.col("local_ts").cast("date").alias("local_date"),
                               F.col("reason").isNull().alias("valid"))
            .agg(F.count(F.lit(1)).alias("n")))
    valid = F.col("valid")
    n = F.col("n")
    zero = F.lit(0).cast("bigint")
    whole_hour = on_whole_hour(F.col("ts_utc"))
    # One chain (instant, then day, then meter) and no join, so the
    # readings are parsed once.
    days = (base.groupBy("meter_id", "local_date")
            .agg(F.sum("n").alias("export_rows"),
                 F.sum(F.when(valid, n).otherwise(zero)).alias("valid_readings"),
                 F.sum(F.when(~valid, n).otherwise(zero)).alias("rejected_rows"),
                 F.min(F.when(valid, F.col("ts_utc"))).alias("first_ts_utc"),
                 F.max(F.when(valid, F.col("ts_utc"))).alias("last_ts_utc"),
                 F.count_if(valid & whole_hour).alias("instants"),
                 F.sum(F.when(valid & (n > 1), n).otherwise(zero)).alias("duplicate_rows")))
    meters = (days.groupBy("meter_id")
              .agg(F.sum("export_rows").alias("export_rows"),
                   F.sum("valid_readings").alias("valid_readings"),
                   F.sum("rejected_rows").alias("rejected_rows"),
                   F.min("first_ts_utc").alias("first_ts_utc"),
                   F.max("last_ts_utc").alias("last_ts_utc"),
                   F.sum("instants").alias("_instants"),
                   F.sum("duplicate_rows").alias("duplicate_rows"),
                   F.count_if((F.col("valid_readings") > 0) & (F.col("valid_readings") != 24))
                   .alias("irregular_days")))
    spine = F.coalesce(hour_number(F.col("last_ts_utc")) - hour_number(F.col("first_ts_utc"), up=True) + 1,
                       F.lit(0).cast("bigint"))
    return meters.select("meter_id", "export_rows", "valid_readings", "rejected_rows",
                         spine.alias("spine_hours"),
                         (spine - F.col("_instants")).alias("missing_hours"),
                         F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
                         F.col("irregular_days").cast("bigint").alias("irregular_days"),
                         "first_ts_utc", "last_ts_utc")


def overtaken_files(files: DataFrame) -> DataFrame:
    """Files that landed after some file of the same meter for a later day.

    ``files`` has one row per file: ``meter_id, source_file, day, landed_at``.
    ``overtaken_by`` counts the other files of the meter with a later day and
    a strictly earlier ``landed_at``.  A running maximum of the days landed so
    far (over the meter's files in landing order) finds the files that can
    be overtaken at all; only those are expanded to the later days up to that
    maximum and matched on meter and day.  Days are numbered by the days each
    meter has, so one file dated centuries ahead adds one day, not the days
    between.
    """
    day_w = Window.partitionBy("meter_id").orderBy("day")
    files = files.withColumn("_day_no", F.dense_rank().over(day_w))
    landed_w = (Window.partitionBy("meter_id").orderBy("landed_at")
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # The frame includes files landing at the same instant; the final
    # strict comparison on landed_at drops them again.
    seen = files.withColumn("_max_day_so_far", F.max("_day_no").over(landed_w))
    candidates = seen.where(F.col("_max_day_so_far") > F.col("_day_no"))
    later_days = candidates.select(
        "meter_id", "source_file", "day", "landed_at",
        F.explode(F.sequence(F.col("_day_no") + 1, F.col("_max_day_so_far")))
        .alias("_later_day"))
    others = files.select("meter_id", F.col("_day_no").alias("_later_day"),
                          F.col("landed_at").alias("_other_landed"))
    return (later_days.join(others, ["meter_id", "_later_day"])
            .where(F.col("_other_landed") < F.col("landed_at"))
            .groupBy("meter_id", "source_file", "day", "landed_at")
            .agg(F.count(F.lit(1)).alias("overtaken_by")))


def day_quality(valid: DataFrame) -> DataFrame:
    """Per meter-day: readings, distinct instants, readings sharing an instant, export files.

    Valid readings are counted once per ``(meter, day, instant, file)``; the
    day figures are derived from that table, so the readings are read once.
    """
    base = (valid.groupBy("meter_id", F.col("local_ts").cast("date").alias("local_date"),
                          "ts_utc", "source_file")
            .agg(F.count(F.lit(1)).alias("n")))
    per_instant = (base.groupBy("meter_id", "local_date", "ts_utc")
                   .agg(F.sum("n").alias("n"))
                   .groupBy("meter_id", "local_date")
                   .agg(F.sum("n").alias("n_readings"), F.count(F.lit(1)).alias("instants"),
                        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0)))
                        .alias("duplicate_rows"),
                        F.min("ts_utc").alias("first_ts"), F.max("ts_utc").alias("last_ts")))
    files = (base.groupBy("meter_id", "local_date", "source_file").agg(F.sum("n").alias("n"))
             .groupBy("meter_id", "local_date").agg(F.count(F.lit(1)).alias("n_files")))
    return per_instant.join(files, ["meter_id", "local_date"])


def period_quality(days: DataFrame, periods: DataFrame, zone: str = ZONE) -> DataFrame:
    """Data quality of each valid billing period: is the bill built on complete data?

    ``days`` is :func:`day_quality`.  ``expected_hours`` are the hours of the
    period inside the meter's series (from its first to its last reading),
    ``missing_hours`` those without a valid reading, ``duplicate_rows`` the
    readings in the period sharing an instant and ``reexported_days`` the
    days held by two or more files.  ``complete`` is true when nothing is
    missing or repeated.
    """
    from voltspan.operators.billing import PERIOD_KEY, period_bounds, period_days, spans_from_daily

    spans = spans_from_daily(days)
    in_period = (period_days(periods, spans).join(days, ["meter_id", "local_date"])
                 .groupBy(*PERIOD_KEY)
                 .agg(F.sum("n_readings").alias("n_readings"), F.sum("instants").alias("instants"),
                      F.sum("duplicate_rows").alias("duplicate_rows"),
                      F.count_if(F.col("n_files") >= 2).alias("reexported_days")))
    bounds = period_bounds(periods, zone).join(spans.select("meter_id", "first_ts", "last_ts"),
                                               "meter_id", "left")
    first = F.greatest(F.col("start_utc"), F.col("first_ts"))
    last = F.least(F.col("end_utc"), F.col("last_ts"))
    expected = F.when(F.col("first_ts").isNotNull() & (last >= first),
                      F.timestamp_diff("HOUR", first, last) + 1).otherwise(F.lit(0))
    zero = F.lit(0).cast("bigint")
    out = bounds.join(in_period, PERIOD_KEY, "left").select(
        *PERIOD_KEY,
        F.coalesce("n_readings", zero).alias("n_readings"),
        expected.cast("bigint").alias("expected_hours"),
        (expected - F.coalesce("instants", zero)).cast("bigint").alias("missing_hours"),
        F.coalesce("duplicate_rows", zero).cast("bigint").alias("duplicate_rows"),
        F.coalesce("reexported_days", zero).cast("bigint").alias("reexported_days"))
    return out.withColumn("complete", (F.col("missing_hours") == 0) & (F.col("duplicate_rows") == 0))
