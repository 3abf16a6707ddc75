"""CLI entry point. Run ``python -m hazeline`` or pass this file to ``spark-submit``."""

from hazeline.cli import main

if __name__ == "__main__":
    main()
