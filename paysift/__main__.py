"""Entry point for ``python -m paysift``."""

from paysift.cli import main

main()
