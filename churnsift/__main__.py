"""Entry point for ``python -m churnsift`` and ``spark-submit``."""

from churnsift.cli import main

if __name__ == "__main__":
    main()
