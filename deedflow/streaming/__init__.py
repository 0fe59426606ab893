"""Structured Streaming jobs over the change feed and the valuation request stream.

Every job keeps its progress in a checkpoint under the shared working folder and writes
its output idempotently, so a restart after a stop neither loses nor double-counts
input. ``run_once`` jobs use the available-now trigger: they drain what has arrived,
possibly in several micro-batches, and stop.
"""
