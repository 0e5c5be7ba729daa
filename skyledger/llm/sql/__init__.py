"""Reference implementations of some corpus jobs in DuckDB SQL, over views named after the tables.

The queries are not meant to scale; the tests compare the jobs' output against them.
"""

from pathlib import Path

REPEATED_PASSAGES_SQL = (Path(__file__).parent / "repeated_passages.sql").read_text()
CONTAMINATION_SQL = (Path(__file__).parent / "contamination.sql").read_text()
