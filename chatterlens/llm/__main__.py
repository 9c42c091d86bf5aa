"""Run the corpus commands: ``python -m chatterlens.llm --help``."""

from chatterlens.cli import main
from chatterlens.llm import commands

main(module=commands)
