import sys

from lodestar.cli import main

sys.exit(main())
