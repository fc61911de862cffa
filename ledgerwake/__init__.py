"""A change-data-capture warehouse for banking tables, built on PySpark.

Change events flow from topics to landing files, raw tables, staging views, a star schema and
SCD Type 2 tables. ``plans`` defines the transformations; ``jobs`` and ``streaming`` write the
results.
"""

__version__ = "0.2.0"
