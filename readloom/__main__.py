"""CLI entry point for ``python -m readloom``."""

from readloom.cli import main

if __name__ == "__main__":
    main()
