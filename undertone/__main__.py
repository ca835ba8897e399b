"""CLI entry point: ``python -m undertone --help``."""

from undertone.cli import main

if __name__ == "__main__":
    main()
