"""End-to-end reports and jobs, each taking a Spark session and a source directory.

A source directory contains one Parquet file or directory per table, named ``NAME.parquet``. Jobs
that write data accept an output directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains reference SQL for each exact report.
"""
