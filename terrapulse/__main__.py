"""Entry point for ``python -m terrapulse``."""

import sys

from terrapulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
