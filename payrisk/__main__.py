"""CLI entry point. Run with `python -m payrisk`, or pass this file to `spark-submit`."""

from payrisk.cli import main

if __name__ == "__main__":
    main()
