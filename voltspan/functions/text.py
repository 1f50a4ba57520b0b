"""Parsers for the text the portal exports: local times, usage and file names.

All of them are built-in Spark expressions (regular expressions, ``try_*``
casts), so they run inside whole-stage code generation and return null for
text that is not valid instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltspan import ZONE
from voltspan.functions.localtime import plus_hours, zone_calendar
from voltspan.schemas import KWH

# English month names, January first; the position is the month number.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]

# `12:00AM 6th May 2024`: hour 1-12, minutes, AM/PM in any case, day with an
# optional ordinal, full month name in any case, four-digit year.  `\z` ends
# the match at the very end of the text (`$` would also allow a final newline).
TIME_PATTERN = r"^(\d{1,2}):(\d{2})([AaPp][Mm]) (\d{1,2})(?:st|nd|rd|th)? ([A-Za-z]+) (\d{4})\z"

# `0.52 kWh`: optional minus, digits, up to four decimals, one space, `kWh`.
USAGE_PATTERN = r"^(-?\d+(?:\.\d{1,4})?) kWh\z"

# Export file names end with the last hour of the day they cover, written
# `11_59PM` or `11 59PM`, then that day and `.csv`.
FILE_DATE_PATTERN = r" to 11[_ ]59PM (\d{1,2})(?:st|nd|rd|th)? ([A-Za-z]+) (\d{4})\.csv\z"


# The month names in a row, ten characters each.
_MONTHS = "".join(f"{m:10}" for m in MONTH_NAMES)


def _month_number(name: Column) -> Column:
    """1-12 for a full English month name in any case, else 0."""
    # Spark's lower() follows Unicode through ICU, which costs more than all other parts of the parser.
    lowered = F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    place = F.call_function("locate", F.concat(lowered, F.lit(" ")), F.lit(_MONTHS)) + 9
    return F.when(place % 10 == 0, F.floor(place / 10).cast("int")).otherwise(0)


def _day_digits(token: Column) -> Column:
    """The day number of ``6th`` or ``12``: drop a two-letter ordinal when present."""
    n = F.length(token)
    has_suffix = ~F.substring(token, -1, 1).rlike(r"^[0-9]\z")
    return F.when(has_suffix, F.substring(token, 1, n - 2)).otherwise(token)


def parse_local_time(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of exported time text, or null if not valid.

    One anchored pattern test validates the whole text; the fields are then
    cut out with plain string functions (split and substring), which is far
    cheaper than one regular-expression extraction per field.  12:xxAM is
    hour 0 and 12:xxPM hour 12; the calendar date must exist.
    """
    parts = F.split(text, " ")
    clock, day_tok, month_tok, year_tok = (F.get(parts, i) for i in range(4))
    hour12 = F.substring_index(clock, ":", 1).try_cast("int")
    minute = F.substring(F.substring_index(clock, ":", -1), 1, 2).try_cast("int")
    pm = F.substring(clock, -2, 1).isin("P", "p")
    day = _day_digits(day_tok).try_cast("int")
    month = _month_number(month_tok)
    year = year_tok.try_cast("int")
    hour24 = F.pmod(hour12, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    valid = text.rlike(TIME_PATTERN) & hour12.between(1, 12) & (minute <= 59) & (month > 0)
    ts = F.try_make_timestamp_ntz(year, month, day, hour24, minute, F.lit(0))
    return F.when(valid, ts)


def parse_usage_kwh(text: Column) -> Column:
    """Exact kWh of usage text such as ``0.52 kWh`` as decimal(18,4), or null.

    After the pattern test the number is the text without its four-character
    `` kWh`` suffix.
    """
    number = F.substring(text, 1, F.length(text) - 4)
    return F.when(text.rlike(USAGE_PATTERN), number.try_cast(KWH))


_FILE_NAME_PATTERN = r"^.*" + FILE_DATE_PATTERN


def file_name_date(name: Column) -> Column:
    """The day an export file covers, from the date that ends its name, or null."""
    text = F.regexp_replace(name, _FILE_NAME_PATTERN, "$1 $2 $3")
    return F.when(name.rlike(FILE_DATE_PATTERN), F.try_to_date(text, "d MMMM yyyy"))


# Every whole hour of a day as the portal writes it, from midnight on.
CLOCKS = [f"{h % 12 or 12:02}:00{half} " for half in ("AM", "PM") for h in range(12)]

# Years whose days are looked up by their text; the few texts of other years are parsed.
USUAL_YEARS = (1980, 2060)


def day_text(day: Column) -> Column:
    """A date as the portal writes it, such as ``6th May 2024``."""
    n = F.dayofmonth(day)
    ordinal = (F.when(n.isin(1, 21, 31), "st").when(n.isin(2, 22), "nd").when(n.isin(3, 23), "rd")
               .otherwise("th"))
    month = F.element_at(F.array(*(F.lit(m.capitalize()) for m in MONTH_NAMES)), F.month(day))
    return F.concat(n.cast("string"), ordinal, F.lit(" "), month, F.lit(" "), F.year(day).cast("string"))


# DataFrame forms of the parsers.

def with_local_time(df, text: str = "date", out: str = "local_ts", zone: str = ZONE,
                    instant: str | None = None):
    """``df`` with ``out``: the wall-clock time of the ``text`` column (see :func:`parse_local_time`).

    Whole hours in the portal's usual form are looked up, the day in a
    broadcast table of each day's hours, which is far cheaper than taking the text
    apart or adding hours; any other text is parsed.  ``instant`` may name a column for
    the UTC instant, set for looked-up hours on days without a clock change.
    """
    t = F.col(text)
    hours_from = lambda start: F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: plus_hours(start, h))
    midnight = F.col("cal_date").cast("timestamp_ntz")
    days = F.broadcast(zone_calendar(df.sparkSession, zone, *USUAL_YEARS).select(
        day_text(F.col("cal_date")).alias("_day_text"), hours_from(midnight).alias("_hours"),
        F.when(F.col("cal_steady"), hours_from(F.timestamp_add("SECOND", -F.col("cal_offset_s"), midnight)))
        .alias("_instants")))
    clocks = F.create_map(*(F.lit(x) for hour, clock in enumerate(CLOCKS) for x in (clock, hour)))
    found = df.join(days, F.substring(t, 9, 100) == F.col("_day_text"), "left").withColumn(
        "_hour", F.element_at(clocks, F.substring(t, 1, 8)))
    # Inside a lambda the long parser adds nothing to the generated code of the
    # row loop, which the JVM compiles only up to 8,000 bytes.
    parsed = F.get(F.transform(F.array(t), parse_local_time), 0)
    added = {out: F.coalesce(F.get("_hours", "_hour"), parsed)}
    if instant:
        added[instant] = F.get("_instants", "_hour")
    return found.withColumns(added).drop("_day_text", "_hours", "_instants", "_hour")


def with_usage_kwh(df, text: str = "usage", out: str = "usage_kwh"):
    """``df`` with ``out``: the exact kWh of the ``text`` column, or null."""
    return df.withColumn(out, parse_usage_kwh(F.col(text)))


def with_file_date(df, name: str = "source_file", out: str = "file_date"):
    """``df`` with ``out``: the day an export file covers, from the end of its name, or null.

    One rewrite turns the name's end into ``d MMMM yyyy`` text, which the
    date parser reads with month names in any case and rejects days that do
    not exist.  Two calls per row stay cheap when a later filter on ``out``
    is pushed below this projection.
    """
    return df.withColumn(out, file_name_date(F.col(name)))
