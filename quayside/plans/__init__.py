"""Built-in jobs for the retail dataset.

Each job takes ``(spark, data_dir)``, returns a DataFrame and never modifies its input. Jobs that
persist tables accept a ``database`` location and resume from its existing state; without one they
use a temporary directory. Each ``*_sql`` module defines the expected results of the corresponding
jobs in DuckDB SQL.
"""
