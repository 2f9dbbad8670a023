"""Command-line entry point for the corpus jobs: ``python -m gavelwatch.llm JOB DATA_DIR [options]``."""

from gavelwatch.cli import main
from gavelwatch.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
