"""CLI entry point: ``python -m quoteloom``."""

from quoteloom.cli import main

if __name__ == "__main__":
    main()
