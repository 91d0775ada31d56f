import sys

from clicklens.cli import main

sys.exit(main())
