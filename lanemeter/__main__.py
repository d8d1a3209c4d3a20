import sys

from lanemeter.cli import main

sys.exit(main())
