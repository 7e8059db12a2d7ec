"""Entry point for ``python -m supplyops`` and ``spark-submit``."""

import sys

from supplyops.cli import main

sys.exit(main())
