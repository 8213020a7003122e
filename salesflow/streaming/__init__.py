"""Structured Streaming forms of the jobs and their replay-safe sinks.

``foreachBatch`` delivers each micro-batch at least once: after a failure the
same epoch is run again.  Every write here is therefore keyed by the epoch
(an epoch folder is overwritten, never appended to twice), and a job's
outputs become visible together through one commit marker written last.
"""
