"""Analyses implemented as DataFrame transformations.

Each has a companion `<name>_query(spark, data_dir)` that runs it on the tables in a data directory,
and a `<name>.sql` file with the equivalent query in plain SQL.
"""
