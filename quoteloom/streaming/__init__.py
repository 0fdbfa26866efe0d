"""Incremental jobs built on Structured Streaming.

Each job takes ``(spark, data_dir, output_dir)``, processes the files that have arrived since its
last run, stops, and returns a snapshot of its output table. Late data is always accepted, so there
are no watermarks, and results do not depend on arrival order or micro-batch boundaries.

Each job stores its checkpoint inside its table's directory. Always move or delete them together.
"""
