"""Predefined queries, grouped by topic. Each takes a SparkSession and an input folder.

Most queries have a `.sql` file of the same name with an independent reference implementation in
DuckDB SQL. The tests compare the two results; see `catalog`.
"""
