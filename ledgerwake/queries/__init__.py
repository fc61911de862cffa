"""Entry points that run each job or report against a directory of exported tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data write
to a new scratch warehouse and read the result back from it. Incremental jobs run several times,
against the export as of earlier dates.

Where a result can be expressed in SQL, ``sql/<name>.sql`` is an independent DuckDB reference query.
"""
