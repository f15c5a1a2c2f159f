"""Product analytics for free trials on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``ml`` transform DataFrames,
``sources`` reads and writes them, ``jobs`` and ``streaming`` publish tables, and ``plans``
combines these into named queries over a directory of input tables.
"""

__version__ = "0.2.0"
