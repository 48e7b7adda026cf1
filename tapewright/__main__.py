import sys

from tapewright.cli import main

sys.exit(main())
