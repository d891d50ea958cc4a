"""Structured Streaming jobs that incrementally update stored tables from the live event log.

Events can arrive weeks late and must still be counted, so no job uses a watermark, which would drop them.
Instead, each micro-batch updates the affected weeks of its target table.
"""
