"""Workload jobs: DataFrame plans plus the ``*_job`` entry points that read tables,
write outputs where a job publishes them, and return the result DataFrame."""
