"""Road traffic analytics on Spark: from GPS pings to road status, history and forecasts."""

__version__ = "0.1.0"
