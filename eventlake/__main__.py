"""Command-line entry point for ingestion: ``python -m eventlake --help``."""

from eventlake.ingestion.launcher import main

if __name__ == "__main__":
    main()
