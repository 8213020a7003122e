"""Whole jobs over a folder of input tables.

Each public function takes ``(spark, data_dir)``, reads the raw tables it
needs from ``data_dir`` and returns its result as a DataFrame, lazily, so the
caller decides whether to collect, write or explain it.
"""
