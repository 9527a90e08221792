"""CLI entry point for ``python -m tablewright``."""

from tablewright.cli import main

if __name__ == "__main__":
    main()
