"""Built-in queries, each taking a SparkSession and the path to a project folder.

See `project.Project` for the tables in that folder. Queries write their files to a new scratch
directory under `spark.checkpoint.dir`; use the functions in `clickframe.jobs` to choose the output
location. The `*_sql` modules reimplement the queries in DuckDB SQL for independent verification.
"""
