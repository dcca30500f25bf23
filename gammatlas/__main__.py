"""Entry point for `python -m gammatlas` and for `spark-submit`."""

from gammatlas.cli import main

if __name__ == "__main__":
    main()
