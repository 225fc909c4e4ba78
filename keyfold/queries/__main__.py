"""Entry point for `python -m keyfold.queries`."""

from keyfold.queries.runner import main

if __name__ == "__main__":
    main()
