"""Job and report entry points, called as `query(spark, data_dir)` on a directory of Parquet tables or a warehouse.

`data_dir` is never modified. Queries that write tables use a sandbox warehouse in the shared checkpoint directory,
which is kept until the application exits. Dates are keyword arguments that default to the first quarter of 2018.
"""
