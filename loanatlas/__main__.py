"""CLI entry point for ``python -m loanatlas`` and spark-submit."""

import sys

from loanatlas.cli import main

sys.exit(main())
