"""Job entry points: each takes a session and a data directory, and returns a DataFrame.

Jobs that write output also take a `target` directory. If it is omitted, they publish to a new
directory under `spark.checkpoint.dir`. No job writes to its data directory.
"""
