"""CLI entry point: ``python -m tillhouse JOB SOURCE [options]``. Also works with ``spark-submit``."""

from tillhouse.cli import main

if __name__ == "__main__":
    main()
