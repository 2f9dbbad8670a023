"""Entry point for ``python -m gavelwatch`` and ``spark-submit``."""

from gavelwatch.cli import main

if __name__ == "__main__":
    main()
