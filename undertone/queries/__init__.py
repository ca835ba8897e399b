"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)``, uses the default settings and returns a DataFrame. The
``*_sql`` modules provide DuckDB SQL reference implementations of some queries for the tests.
"""
