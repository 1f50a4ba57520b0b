"""voltspan: interval-meter analytics and time-of-use billing on Spark.

Hourly electricity exports for any number of meters are read as DataFrames,
validated, placed on UTC instants across daylight-saving changes, priced
against a tariff table and rolled up by day, month, billing period and
account.  Every operator is a function from DataFrames to DataFrames built
from Spark's built-in expressions, so Catalyst plans and distributes the
work; nothing is collected to the driver.
"""

ZONE = "Pacific/Auckland"

__all__ = ["ZONE"]
