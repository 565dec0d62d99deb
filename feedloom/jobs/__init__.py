"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that also write output
take ``out_dir``, the path of the :class:`~feedloom.sinks.store.Store` to publish to. If it is omitted, they write to
a new directory under ``spark.checkpoint.dir``.
"""
