"""Structured Streaming versions of the jobs, with the same results as their batch versions.

The modules build writers with checkpoints configured, and ``jobs`` wires them to tables. Pass
writers to ``run_available_now`` to process the current backlog, or to ``run_continuously``.

None of them sets a watermark. A watermark tracks the maximum event time seen so far, so a single
future-dated row caused by clock skew would make Spark drop subsequent valid rows as late.
"""
