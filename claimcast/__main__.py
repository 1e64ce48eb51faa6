import sys

from claimcast.cli import main

sys.exit(main())
