"""Built-in queries. Each takes a SparkSession and the folder containing the Parquet tables.

Queries that write output do so under the session's shared folder, where it is kept until the
application ends. To persist a history, a model or streaming tables, call the query's underlying
function with your own path.

`sql/` contains plain SQL reference implementations of most queries, which the tests compare against.
"""
