"""``python -m tableworks``: see ``tableworks.cli``."""

import sys

from tableworks.cli import main

sys.exit(main())
