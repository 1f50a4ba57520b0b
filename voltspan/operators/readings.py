"""From current export rows to valid hourly readings, and the rows rejected on the way.

A current export row is a valid reading when its time text parses, lies on
the hour, exists exactly once in local time (or is resolved by file order in
the repeated autumn hour) and its usage text parses.  Every other row goes to
the quarantine with the first reason that applies; nothing is dropped
silently and nothing is de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltspan import ZONE
from voltspan.functions.bands import calendar_parts as _calendar
from voltspan.functions.localtime import plus_hours, utc_to_wall, wall_to_utc
from voltspan.functions.text import with_local_time, with_usage_kwh

# Reject reasons, in the order they are tested.
REASONS = ["bad_date", "off_grid", "skipped_hour", "ambiguous", "bad_usage"]


def normalize_times(current: DataFrame) -> DataFrame:
    """Add ``local_ts``, the wall-clock time of the ``date`` text, null when not valid."""
    return with_local_time(current, "date", "local_ts")


def normalize_usage(current: DataFrame) -> DataFrame:
    """Add ``usage_kwh``, the exact kWh of the ``usage`` text, null when not valid."""
    return with_usage_kwh(current, "usage", "usage_kwh")


def _localize(current: DataFrame, zone: str) -> DataFrame:
    """Add ``local_ts``, ``ts_utc``, ``_on_grid`` and ``_tz_issue`` (skipped_hour, ambiguous).

    Within one file, a wall time that occurs twice at the autumn change maps
    its first row (by ``row_no``) to the earlier instant and its second to the
    later one; held once or more than twice, it cannot be placed.
    """
    local_ts = F.col("local_ts")
    timed = with_local_time(current, "date", "local_ts", zone, instant="_instant")
    # On dates without a clock change (nearly all) the instant of a whole hour is
    # looked up with its wall time.  Other rows convert; each conversion is its own
    # column so it runs once per row.
    steady = F.col("_instant").isNotNull()
    staged = timed.withColumns({
        "_on_grid": steady | (local_ts.isNotNull() & (F.minute(local_ts) == 0)),
        "_earlier": F.coalesce("_instant", wall_to_utc(local_ts, zone))})
    on_grid, earlier = F.col("_on_grid"), F.col("_earlier")
    staged = staged.withColumns({
        "_skipped": ~steady & (utc_to_wall(earlier, zone) != local_ts),
        "_repeated": ~steady & on_grid & (utc_to_wall(plus_hours(earlier, 1), zone) == local_ts)})
    skipped, repeated = F.col("_skipped"), F.col("_repeated")
    # The file's rows at repeated wall times (normally none, two on a
    # fall-back day), gathered over the file partition that the current-row
    # window already sorted, so this adds neither a shuffle nor a sort.
    file_w = Window.partitionBy("meter_id", "source_file")
    repeats = F.collect_list(F.when(repeated, F.struct(local_ts.alias("t"), F.col("row_no").alias("r"))))
    staged = staged.withColumn("_repeats", repeats.over(file_w))
    same = F.filter(F.col("_repeats"), lambda x: x["t"] == local_ts)
    staged = staged.withColumns({
        "_n_same": F.when(repeated, F.size(same)),
        "_nth": F.when(repeated, F.size(F.filter(same, lambda x: x["r"] <= F.col("row_no")))),
    })
    n_same, nth = F.col("_n_same"), F.col("_nth")
    ts_utc = (F.when(steady, earlier)
              .when(~on_grid | skipped, F.lit(None))
              .when(~repeated, earlier)
              .when((n_same == 2) & (nth == 1), earlier)
              .when((n_same == 2) & (nth == 2), plus_hours(earlier, 1)))
    issue = (F.when(steady | ~on_grid, F.lit(None))
             .when(skipped, F.lit("skipped_hour"))
             .when(repeated & (n_same != 2), F.lit("ambiguous")))
    return (staged.withColumns({"ts_utc": ts_utc.cast("timestamp_ntz"), "_tz_issue": issue})
            .drop("_instant", "_earlier", "_skipped", "_repeated", "_repeats", "_n_same", "_nth"))


def classified_rows(current: DataFrame, zone: str = ZONE, on_error: str = "reject") -> DataFrame:
    """Every current export row with ``local_ts``, ``ts_utc``, ``usage_kwh`` and ``reason``.

    ``reason`` is null for valid readings.  Valid readings and rejects are two
    filters of this one plan, so together they partition the current rows.
    With ``on_error="raise"`` the first row that is not a valid reading fails
    the job instead, naming its file, row and reason.
    """
    if on_error not in ("reject", "raise"):
        raise ValueError("on_error must be 'reject' or 'raise'")
    placed = _localize(normalize_usage(current), zone)
    reason = (F.when(F.col("local_ts").isNull(), F.lit("bad_date"))
              .when(~F.col("_on_grid"), F.lit("off_grid"))
              .when(F.col("_tz_issue").isNotNull(), F.col("_tz_issue"))
              .when(F.col("usage_kwh").isNull(), F.lit("bad_usage")))
    out = placed.withColumn("reason", reason).drop("_tz_issue", "_on_grid")
    if on_error == "raise":
        message = F.format_string("export row %s of %s is not a valid reading: %s",
                                  F.col("row_no"), F.col("source_file"), F.col("reason"))
        out = out.withColumn("reason", F.when(F.col("reason").isNotNull(), F.raise_error(message))
                             .cast("string"))
    return out


def localize_readings(current: DataFrame, zone: str = ZONE) -> DataFrame:
    """UTC instants of parsed on-the-hour wall times (null where they cannot be placed)."""
    placed = _localize(current, zone)
    return (placed.where("_on_grid")
            .select("meter_id", "source_file", "row_no", "local_ts", "ts_utc"))


def valid_readings(classified: DataFrame) -> DataFrame:
    """Rows of :func:`classified_rows` that are valid readings, all columns kept."""
    return classified.where(F.col("reason").isNull())


def parse_readings(current: DataFrame, zone: str = ZONE, on_error: str = "reject") -> DataFrame:
    """Valid hourly readings: local time, UTC instant and kWh, repeats kept.

    Rows that are not valid readings are left out (see :func:`reject_bad_rows`
    for the quarantine), or fail the job with ``on_error="raise"``.
    """
    return (valid_readings(classified_rows(current, zone, on_error))
            .select("account_id", "meter_id", "source_file", "row_no",
                    "local_ts", "ts_utc", "usage_kwh"))


def reject_bad_rows(current: DataFrame, zone: str = ZONE) -> DataFrame:
    """Current export rows that are not valid readings, with the first failing reason."""
    return (classified_rows(current, zone).where(F.col("reason").isNotNull())
            .select("meter_id", "source_file", "row_no", "date", "usage", "reason"))


def calendar_parts(readings: DataFrame) -> DataFrame:
    """Add local date, year, month, day, day of year, weekday (Monday 0) and hour."""
    return readings.withColumns(_calendar(F.col("local_ts")))


def order_readings(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Readings range-partitioned and sorted by ``(meter_id, ts_utc)`` for export.

    Range partitioning keeps the output in order across partitions without a
    single-task sort, and splits a large meter over several partitions.
    """
    parts = [partitions] if partitions else []
    return (readings.repartitionByRange(*parts, "meter_id", "ts_utc")
            .sortWithinPartitions("meter_id", "ts_utc"))
