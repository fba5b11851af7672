"""CLI entry point for `python -m appvitals` and `spark-submit appvitals/__main__.py`."""

from appvitals.cli import main

if __name__ == "__main__":
    main()
