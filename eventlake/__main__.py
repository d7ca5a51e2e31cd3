"""``python -m eventlake``: see :mod:`eventlake.cli`."""

import sys

from eventlake.cli import main

sys.exit(main())
