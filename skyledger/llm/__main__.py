"""Command-line entry point: `python -m skyledger.llm JOB ...` runs one corpus job."""

from skyledger.cli import main
from skyledger.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
