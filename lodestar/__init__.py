"""lodestar: Spark-native batch analytics for web logs, text, sessions and rankings.

The package is a set of plain functions over DataFrames:

* ``lodestar.sources``   -- readers and writers for the raw formats (access logs,
  application-log archives, web-archive files, delimited text, JSON lines).
* ``lodestar.functions`` -- column expressions (time conversion, tokenizing,
  keyword flags, labels) that stay inside Spark's JVM code generation.
* ``lodestar.operators`` -- reusable relational building blocks: ranking,
  sessionization, interval overlap joins, word statistics, sentiment,
  frequency trends, link rank and sketches.
* ``lodestar.plans``     -- the end-to-end analyses built from those pieces.
* ``lodestar.streaming`` -- incremental versions of some analyses that keep
  their result tables current while input keeps arriving.
"""

__version__ = "0.1.0"
