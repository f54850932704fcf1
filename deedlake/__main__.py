"""Run as `python -m deedlake`, or pass this file to spark-submit."""

from deedlake.cli import main

if __name__ == "__main__":
    main()
