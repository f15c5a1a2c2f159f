"""Named queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also take
a ``target``, which defaults to a new directory under ``spark.checkpoint.dir``.

Queries expressible in plain SQL have a DuckDB reference query in an adjacent constant. The
reference SQL favours clarity over speed, and the tests check the Spark results against it.
"""
