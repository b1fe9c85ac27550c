"""End-to-end jobs: each public function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the raw exports as Parquet tables (``<folder>/<name>.parquet``).
Jobs that must write tables write them under the session's shared checkpoint
folder, in a sub-folder private to the run.
"""
