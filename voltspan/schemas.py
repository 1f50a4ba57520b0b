"""Explicit schemas and column groups shared by the operators."""

from pyspark.sql import types as T

KWH = T.DecimalType(18, 4)
RATE = T.DecimalType(12, 8)

# Raw rows of the daily CSV exports as they land, one row per data row.
EXPORT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("meter_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("usage", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

EXPORT_COLUMNS = [f.name for f in EXPORT_SCHEMA.fields]

# The download folder listing.
LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

# The four tariff bands, in the order reports use.
BANDS = ["night", "weekend", "peak", "off_peak"]

# kWh measures: usage, the four bands and weekday (peak plus off-peak).
KWH_MEASURES = ["usage_kwh", "night_kwh", "weekend_kwh", "peak_kwh",
                "off_peak_kwh", "weekday_kwh"]
CHARGE_MEASURES = ["usage_charge", "daily_charge", "total_charge"]
MEASURES = KWH_MEASURES + CHARGE_MEASURES

# Band shares, in percent of usage.
SHARES = ["night_perc", "weekend_perc", "weekday_perc", "off_peak_perc", "peak_perc"]
SHARE_SOURCES = {"night_perc": "night_kwh", "weekend_perc": "weekend_kwh",
                 "weekday_perc": "weekday_kwh", "off_peak_perc": "off_peak_kwh",
                 "peak_perc": "peak_kwh"}

# Tariff charges billing needs, in the order validation reports them.
TARIFF_CHARGES = ["daily_cents", "night_cents", "peak_cents", "off_peak_cents",
                  "weekend_cents", "tax_rate", "discount"]

PERIOD_KEY = ["meter_id", "period_id", "first_day", "last_day"]
