"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

They connect the library's jobs and reports to the input tables in `viewlake.sources.inputs`.
Queries that write tables use a new directory under `spark.checkpoint.dir`; to persist tables
across runs, call the jobs directly with your own output locations.
"""
