"""End-to-end jobs.  Each public job is a function of ``(spark, tables_dir)``
returning a DataFrame; jobs that must persist outputs write them under the
shared folder named by ``spark.checkpoint.dir`` (see :mod:`canopy.workspace`)."""
