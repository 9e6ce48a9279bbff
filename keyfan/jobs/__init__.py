"""Jobs that extract data from a metering database.

Every job takes a Spark session and a directory with one ``<table>.parquet`` per table, and returns a DataFrame. Jobs
that write data also take an ``output`` path. The source is an embedded database over those files, unless the Spark
setting ``spark.keyfan.config`` points to a JSON file with a ``source`` entry in the same format as the CLI config.

The ``*_SQL`` constant next to each job is its reference query in DuckDB SQL. The tests compare the two results.
"""
