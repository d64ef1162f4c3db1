import sys

from martwright.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
