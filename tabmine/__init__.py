"""tabmine: basket mining, statistics, model fitting and stream ingest on Spark DataFrames.

The package is a set of plain functions over DataFrames plus ``pyspark.ml``
pipelines.  The caller owns the SparkSession; column names, thresholds and
paths are arguments.  Only model-sized values (coefficients, centres,
metrics) are ever brought back to the Python process.

Subpackages
-----------
sources    readers for CSV, JSON, text and Parquet inputs, JSON record decoding, keyed tables
functions  scalar Column helpers (parsing, splitting, rounding)
operators  relational operators, basket mining, text counts, statistics, models, recommendation
streaming  topic publishing and exactly-once stream ingest
plans      end-to-end jobs over the workload tables, one function per job
"""

__version__ = "0.1.0"
