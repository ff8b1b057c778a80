"""End-to-end jobs over the workload tables.

Every public job takes ``(spark, data_dir)``, reads the Parquet tables it needs
from ``data_dir`` with declared schemas and returns its result as a DataFrame.
Jobs that produce intermediate tables (baskets, itemsets, fitted models) write
them below the session's ``spark.checkpoint.dir`` so later steps read stored
data instead of recomputing lineage; a job that several reports share is
computed once per session and data folder (see :mod:`tabmine.plans.store`).
"""
