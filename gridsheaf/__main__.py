"""Entry point for ``python -m gridsheaf`` and for ``spark-submit``."""

from gridsheaf.cli import main

raise SystemExit(main())
