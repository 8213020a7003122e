"""Sales-feed analytics on Spark DataFrames.

The package turns raw message feeds (shop orders, comma-delimited sales,
stamped sentences), log files, request polls and wide-column cell mutations
into the results a live sales dashboard and its companion jobs need:
per-shop revenue totals that stay right when micro-batches are retried,
leaderboards, a per-second cumulative revenue curve, count and time windows,
word counts, lookups and replay-safe sinks.

Layout:

* ``sources``   -- declared schemas and readers (batch and streaming).
* ``functions`` -- column expressions: strict parsing, tokenising, keys, formats.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs over a folder of tables, one function per result.
* ``streaming`` -- Structured Streaming forms of the jobs and their sinks.
"""

__version__ = "0.1.0"
