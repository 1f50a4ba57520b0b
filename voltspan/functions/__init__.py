"""Column expressions used inside the operators: text parsing, local time and bands."""

from voltspan.functions.bands import band, band_flags, calendar_parts
from voltspan.functions.localtime import (epoch_micros_ntz, local_day_start_utc, local_hour_utc, plus_hours,
                                           utc_to_wall, wall_to_utc)
from voltspan.functions.text import file_name_date, parse_local_time, parse_usage_kwh

__all__ = ["band", "band_flags", "calendar_parts", "epoch_micros_ntz", "local_day_start_utc",
           "local_hour_utc", "plus_hours", "utc_to_wall", "wall_to_utc", "file_name_date",
           "parse_local_time", "parse_usage_kwh"]
