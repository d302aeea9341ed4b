"""``python -m kerbside.llm``: run a corpus query by name."""

from kerbside.cli import main

raise SystemExit(main(areas=["llm"]))
