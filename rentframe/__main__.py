"""CLI entry point for `python -m rentframe`."""

from rentframe.cli import main

if __name__ == "__main__":
    main()
