import sys

from tillhouse.cli import main

sys.exit(main())
