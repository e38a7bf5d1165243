"""CLI entry point for ``python -m readloom`` and ``spark-submit readloom/__main__.py``."""

import sys

from readloom.cli import main

sys.exit(main())
