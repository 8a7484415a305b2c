"""Predefined jobs and reports. Each takes a SparkSession and a folder, and returns a DataFrame.

Reports read either a folder of raw feeds or a warehouse, and use the warehouse's settings unless overridden.
Jobs that persist tables write to `target`, which defaults to a new folder under `spark.checkpoint.dir`.

The `sql` folder defines each result in plain SQL; see `definitions`.
"""
