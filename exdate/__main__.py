"""Entry point for ``python -m exdate``."""

from exdate.cli import main

if __name__ == "__main__":
    main()
