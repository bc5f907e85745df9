"""CLI entry point: ``python -m growthmill --help``."""

from growthmill.cli import main

if __name__ == "__main__":
    main()
