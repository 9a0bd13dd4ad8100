"""Command-line entry point: ``python -m forgone.llm NAME DATA_DIR [options]``."""

from forgone.cli import discover_commands, main
from forgone.llm import queries

if __name__ == "__main__":
    main(available=discover_commands([queries]))
