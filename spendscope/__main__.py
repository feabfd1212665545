import sys

from spendscope.cli import main

sys.exit(main())
