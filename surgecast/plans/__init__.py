"""End-to-end jobs and the queries built on the operators.

Every public function here takes ``(spark, data_dir)`` -- a session and the
folder holding the input tables as ``<name>.parquet`` -- plus optional
parameters, and returns a DataFrame.
"""
