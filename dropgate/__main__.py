import sys

from dropgate.cli import main

sys.exit(main())
