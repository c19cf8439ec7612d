import sys

from depotlens.cli import main

sys.exit(main())
