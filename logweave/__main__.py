"""``python -m logweave <job> <folder>``: see ``logweave.cli``."""

import sys

from logweave.cli import main

sys.exit(main())
