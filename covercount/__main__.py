"""Entry point for ``python -m covercount`` and ``spark-submit``."""

from covercount.cli import main

if __name__ == "__main__":
    main()
