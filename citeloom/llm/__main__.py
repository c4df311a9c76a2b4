"""Training-data CLI entry point for ``python -m citeloom.llm`` and ``spark-submit``."""

from citeloom.llm.cli import main

if __name__ == "__main__":
    main()
