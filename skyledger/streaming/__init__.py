"""Structured Streaming jobs over incoming files of requests or snapshot rows.

Rows may be late, out of order or duplicated. Late data is never dropped, so no job uses a
watermark. Each job stores its tables and its checkpoint in one target directory, and resumes from
that checkpoint when restarted with the same directory.
"""
