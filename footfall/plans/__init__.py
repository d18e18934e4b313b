"""Predefined queries over a data directory (see `sources.tables`): `query(spark, data_dir)`.

Each module has a companion `NAME_sql` module with reference implementations in plain DuckDB SQL,
wherever SQL can express the query. The tests compare the two.
"""
