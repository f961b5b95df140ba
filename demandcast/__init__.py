"""demandcast: hourly bike-share demand forecasting on Spark.

The library turns landed trip exports and hourly weather responses into
system-wide hourly demand, a 7 x 24 station profile, calendar/weather/trend
features, a boosted-tree forecast and per-station allocations of that forecast.
Every function takes and returns Spark DataFrames; nothing is pulled to the
driver except small fitted state (feature origin, trend coefficients, holiday
codes, fold bounds).
"""

__version__ = "0.1.0"
