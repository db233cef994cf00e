"""Structured Streaming jobs that incrementally maintain a result table.

Results match those of the batch operators on the same input, regardless of arrival order,
duplicates or micro-batch boundaries. Late data is never dropped.
"""
