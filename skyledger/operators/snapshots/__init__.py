"""Operators for table snapshots stored as text.

A snapshot row has a `step_id`, a `dataset` code, a `side` and an array of `cells`. A *capture* is
the rows for one step and dataset. Its `expected` side comes from a trusted copy of a database and
its `actual` side from a copy under test; rows with any other side are ignored. The *baseline* is
the expected side of step 0.
"""
