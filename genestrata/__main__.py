"""Entry point for ``python -m genestrata``."""

import sys

from genestrata.cli import main

sys.exit(main())
