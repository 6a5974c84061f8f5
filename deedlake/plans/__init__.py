"""Predefined queries over a directory of input tables. Each is a function of `(spark, data_dir)`.

The directory contains these tables, stored as `<name>.parquet`:

- `raw_sales`: the bronze layer as 21 string columns;
- `source_lines`: the archive of CSV deliveries, one row per line;
- `typed_sales`: typed but unvalidated sales;
- `sale_changes`: the change log of subsequent inserts, updates and deletes.

Queries that write data use a new scratch directory and never touch a live lake. The `sql` directory contains
the equivalent DuckDB SQL for each query with an exact result.
"""
