"""logweave: build-server and system log analytics on Apache Spark.

Raw multi-line log text becomes structured events, similar messages are
clustered into templates with stable ids, ordered rules ignore, tag or
reclassify events, and the results are stored as Parquet tables that a set of
DataFrame queries (listings, top-k, cross-file comparisons, trends, syslog
correlation) read back. Every operator is a function from DataFrames to a lazy
DataFrame; nothing is collected unless the caller asks.
"""

__version__ = "0.1.0"
