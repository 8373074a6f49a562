"""Jobs, grouped by data lake stage.

Each subpackage's modules take and return DataFrames. Its ``queries`` module exposes them as
``(spark, data_dir)`` functions over a directory of tables, and its ``sql`` directory holds
plain SQL reference implementations for the tests.
"""
