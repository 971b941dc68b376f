"""Entry point for ``python -m farebox``; see ``farebox.cli``."""

from farebox.cli import main

raise SystemExit(main())
