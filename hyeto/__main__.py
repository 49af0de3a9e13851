import sys

from hyeto.cli import main

sys.exit(main())
