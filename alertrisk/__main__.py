"""Run a job from the command line; see ``python -m alertrisk --help``."""

from alertrisk.cli import main

if __name__ == "__main__":
    main()
