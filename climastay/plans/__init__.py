"""Named jobs.  Every public job takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is the folder holding the input tables as ``<name>.parquet``.  The
DataFrame-level steps the jobs are built from are public as well, so a pipeline can
feed them from any source.
"""
