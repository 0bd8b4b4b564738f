"""Entry point for ``python -m clipkeep``."""

from clipkeep.cli import main

if __name__ == "__main__":
    main()
