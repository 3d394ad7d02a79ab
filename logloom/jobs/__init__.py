"""Built-in jobs, with one package per CLI mode.

Every job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``, and return a view of
the written data. Streaming jobs resume when rerun with the same ``output_dir``.

A ``.sql`` file next to a job defines its expected result in plain DuckDB SQL; the tests compare the two.
"""
