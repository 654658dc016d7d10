"""Entry point for ``python -m catchment`` and for ``spark-submit``."""

import sys

from catchment.cli import main

sys.exit(main())
