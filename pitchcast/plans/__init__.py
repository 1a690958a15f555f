"""Batch jobs.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs with ``registry_dir`` read the models that training registered there
as well as those in the input tables. Each ``*_sql`` module holds DuckDB reference queries for the
corresponding job module, and the tests compare their results.
"""
