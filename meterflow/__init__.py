"""meterflow: Spark-native analytics for subscriber data-usage records.

The library turns raw usage messages into a pseudonymised lake, filters
traffic by subscriber consent, raises usage alerts over event-time windows,
reports records that arrive late and keeps monthly hour-of-day usage
profiles.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so the same code runs on batch tables and on
Structured Streaming inputs and stays inside whole-stage code generation.
"""

__version__ = "0.1.0"
