"""Named jobs: each takes (spark, root) where root is the folder holding the
raw tables as ``<name>.parquet``, and returns the job's result DataFrame."""
