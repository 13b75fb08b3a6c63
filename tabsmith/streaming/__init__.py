"""Structured Streaming versions of the ledger, stage-state and run-metric jobs.

Each job reads a table as a stream, keeps its progress in a checkpoint
folder (so a restart neither loses nor repeats input) and writes its result
after every micro-batch. Run with ``trigger(availableNow=True)`` they
process what has arrived and stop; the final result equals the batch job
over the whole table.
"""
