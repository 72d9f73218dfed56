import sys

from doordrop.cli import main

sys.exit(main())
