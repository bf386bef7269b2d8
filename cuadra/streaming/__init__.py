"""Streaming jobs that apply the batch jobs' business rules to files as they arrive.

Each stream updates its target tables with exactly-once semantics. The final result is independent
of arrival order, micro-batch boundaries and restarts, and late data is never dropped.
"""
