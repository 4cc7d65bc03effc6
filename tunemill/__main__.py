"""CLI entry point. Run ``python -m tunemill`` or pass this file to ``spark-submit``."""

import sys

from tunemill.cli import main

sys.exit(main())
