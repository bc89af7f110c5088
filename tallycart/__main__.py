"""Entry point for ``python -m tallycart`` and ``spark-submit``."""

from tallycart.cli import main

if __name__ == "__main__":
    main()
