"""Entry point for `python -m tripmill` and for `spark-submit`."""

from tripmill.cli import main

if __name__ == "__main__":
    main()
