"""CLI entry point for the corpus reports: ``python -m quoteloom.llm --help``."""

from quoteloom import cli, llm
from quoteloom.llm import reports

if __name__ == "__main__":
    cli.main(commands=cli.discover_commands(reports), package=llm)
