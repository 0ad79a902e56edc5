import sys

from retailflow.cli import main

sys.exit(main())
