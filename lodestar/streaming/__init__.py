"""Incremental analyses over arriving files.

Each job reads its input folder as an unbounded stream and keeps a result table
current in a folder of its own.  Spark's checkpoint (offsets and aggregation
state) records progress; every micro-batch writes only into folders named by
its batch id, replacing them, so a batch that is replayed after a failure
rewrites exactly the same files and nothing is lost or counted twice.  Result
tables are update logs: the current value of a key is the row of the latest
batch that changed it.
"""
