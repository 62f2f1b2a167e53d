import sys

from strikesieve.cli import main

sys.exit(main())
