"""Named queries and jobs: functions of ``(spark, data_dir)`` that read the tables
of a data folder and return a lazy result, plus SQL statements of the same
results used by the tests."""
