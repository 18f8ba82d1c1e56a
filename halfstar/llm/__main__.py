"""Run a corpus report from the command line: `python -m halfstar.llm REPORT --input DIR [--output DIR]`."""

from halfstar.cli import main
from halfstar.llm import reports

if __name__ == "__main__":
    main(modules=[reports])
