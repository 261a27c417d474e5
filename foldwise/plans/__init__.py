"""Jobs that combine operators and models into pipelines for specific tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables
or models also take ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
