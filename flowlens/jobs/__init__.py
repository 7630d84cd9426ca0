"""Named jobs: each takes (spark, data_dir) plus optional parameters and returns
a DataFrame.  ``data_dir`` holds the raw tables as ``<name>.parquet``."""
