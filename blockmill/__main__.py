import sys

from blockmill.cli import main

sys.exit(main())
