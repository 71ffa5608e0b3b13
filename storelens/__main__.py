"""CLI entry point for ``python -m storelens``."""

import sys

from storelens.cli import main

sys.exit(main())
