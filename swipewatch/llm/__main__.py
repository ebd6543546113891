"""Entry point for ``python -m swipewatch.llm`` and ``spark-submit``."""

from swipewatch.llm.cli import main

if __name__ == "__main__":
    main()
