"""Predefined queries over a data directory that holds the standard tables as `<name>.parquet`.

Every public function in these modules takes (spark, data_dir) and returns a DataFrame. Queries that
write results also take `output`, which defaults to a new directory on shared storage.
The `*_sql` modules define equivalent DuckDB queries that the tests use as a reference.
"""
