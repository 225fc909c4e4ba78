"""List the built-in corpus jobs, or run one."""

from keyfold.llm import queries
from keyfold.queries.runner import main

if __name__ == "__main__":
    main(modules=[queries])
