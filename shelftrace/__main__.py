"""Entry point for `python -m shelftrace`."""

import sys

from shelftrace.cli import main

sys.exit(main())
