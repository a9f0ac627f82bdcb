"""citysense: batch reports and live alerts for a city environmental-sensor network, on Spark."""

__version__ = "0.1.0"
