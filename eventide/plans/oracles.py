"""Reference SQL for the jobs, one ``.sql`` file per job in ``plans/sql``.

Each file states the job's result over the raw tables in plain SQL (window
functions and self-joins that need a whole key in one place), as an
independent check of the distributed plans on small data.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text over tables registered under their own names."""
    folder = resources.files("eventide.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
