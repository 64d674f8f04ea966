"""ledgerlake: a Spark-native payments warehouse.

Loads dirty transactions, cancellations and exchange rates from slot files,
daily files and an event topic; validates and deduplicates transactions into a
clean table; and serves the business reports built on it.  Every job is a
DataFrame plan, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
