"""Entry point for `python -m dewline` and for spark-submit."""

import sys

from dewline.cli import main

sys.exit(main())
