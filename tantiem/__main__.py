"""Entry point for ``python -m tantiem``."""

from tantiem.cli import main

main()
