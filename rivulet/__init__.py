"""rivulet: event analytics on Spark DataFrames and Structured Streaming.

The package is organised as
  functions/  column expressions (tokenizing, strict parsing, JSON, keys, time),
  operators/  DataFrame-to-DataFrame operators (aggregates, ordered scans, joins,
              deduplication, windows, patterns, sketches),
  sources/    readers (tables, topics, line feeds, relational scans, cell scans),
  sinks/      writers (key-value stores, wide-column cells, search index, JDBC,
              text, topics),
  streaming/  streaming forms of the jobs (checkpointed, restartable),
  plans/      the end-to-end jobs, each a function of (spark, data_dir).
"""

__version__ = "0.1.0"
