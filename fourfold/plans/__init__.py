"""Named queries over a folder of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Any files it writes go to a new
folder under ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent reference queries in
DuckDB SQL, and the tests compare the results.
"""
