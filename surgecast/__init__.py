"""surgecast: overdose surveillance analytics on Apache Spark.

Two halves share this package:

* public statistics -- monthly mortality, census payloads and annual answers are
  cleaned into tables and answered with trend, ranking, per-capita and
  community-vulnerability queries;
* event prediction -- four event feeds are deduplicated and validated (batch or
  Structured Streaming), fused into a zip-code by 6-hour grid with temporal and
  spatial features and surge labels, and used to train, evaluate and explain
  boosted-tree surge models with Spark ML.

Every operator is a function from DataFrames (plus parameters) to a DataFrame,
so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
