"""`python -m skyledger`: run a job from the command line."""

from skyledger.cli import main

if __name__ == "__main__":
    main()
