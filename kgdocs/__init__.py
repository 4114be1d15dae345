"""Entity documents and dump analytics for knowledge-base statement dumps on Spark.

Subpackages:

* ``sources``: read dump lines (text files or Parquet tables) and slice them
  into statements;
* ``functions``: column expressions for terms and text analysis;
* ``operators``: document layouts, reports, analysis, link graph, estimates,
  learned labels and the live feed, each a DataFrame-to-DataFrame job;
* ``sinks``: TREC text, report files and rerunnable run folders;
* ``plans``: named queries over a knowledge-base folder, batch jobs that write
  their results, and reference SQL for the queries;
* ``streaming``: Structured Streaming jobs over the live feed.
"""

__version__ = "0.1.0"
