"""Predefined jobs over a data directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

Plans only wire inputs to the operators, sinks and streaming jobs. Plans that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it.
"""
