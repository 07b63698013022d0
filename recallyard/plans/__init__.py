"""Entry points for every job and report, called as `name(spark, data_dir)` on Parquet extracts.

Reports read the extracts directly. Loads run in a sandbox: a fresh warehouse is created in the
shared directory, the feeds are delivered to it as CSV files, and the stored result is read back.
This shows the effect of a load on a copy of the data without modifying the extracts.

The `sql` directory has reference queries in DuckDB SQL, which the tests compare each plan against.
"""
