"""``python -m stayledger``: see ``stayledger.cli``."""

import sys

from stayledger.cli import main

sys.exit(main())
