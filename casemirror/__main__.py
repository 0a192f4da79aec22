"""Entry point for `python -m casemirror` and spark-submit."""

import sys

from casemirror.cli import main

sys.exit(main())
