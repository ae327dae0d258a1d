"""sitelens: Spark jobs for page-view dumps, social posts, ratings and linked articles.

The package is a set of functions from DataFrames to DataFrames, grouped as

* ``sources``   - readers for the raw tables and text dumps, and text sinks;
* ``functions`` - column expressions shared by the jobs (field parsing, title hashing);
* ``operators`` - batch operators per domain (page counts, hashtags, ratings,
  factor models, social graph, link graph, connected components, PageRank);
* ``streaming`` - Structured Streaming versions of the incremental jobs;
* ``plans``     - end-to-end jobs and table-level entry points taking a folder of tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
