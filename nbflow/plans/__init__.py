"""Named jobs: each composes operators over a warehouse folder of tables.

Every job takes ``(spark, warehouse)`` and returns a DataFrame; jobs that
write folders take an optional target and otherwise write under the
session's ``spark.checkpoint.dir``."""
