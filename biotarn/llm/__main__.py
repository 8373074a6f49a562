"""Run a corpus job by name: ``python -m biotarn.llm <job> <folder> [options]``."""

from biotarn.cli import main
from biotarn.llm import queries

main(modules=[queries])
