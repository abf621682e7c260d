"""tidewater: Spark jobs for three kinds of data work.

* ``plans.mart``: a per-district crime summary built from a dirty offense
  dictionary and an incident fact table, with the data-quality audits that
  precede it.
* ``plans.weblog`` and ``streaming.weblog``: access-log lines turned into typed
  request events (batch or as a stream), stored in a date-partitioned table,
  and the time/status aggregates behind a request dashboard.
* ``plans.passengers``, ``plans.features`` and ``plans.survival``: profiling a
  passenger table, encoding it into model features, and training, validating,
  saving and applying survival classifiers with MLlib.

Every job is a DataFrame-in, DataFrame-out function; the caller owns the
session.  Functions named after a query take ``(spark, base_dir)`` where
``base_dir`` holds one Parquet file per input table.
"""

__all__ = ["session"]
