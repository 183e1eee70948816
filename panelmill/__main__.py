"""CLI entry point for ``python -m panelmill`` and ``spark-submit``."""

from panelmill.cli import main

raise SystemExit(main())
