"""Reference SQL of the jobs whose result SQL can state exactly.

Each statement lives in ``sql/{job}.sql`` beside the job code and reads the
input tables as views named after them (``ev_registrations``,
``ev_csv_lines``, ``stage_runs``, ``ev_summary_stored``).  They are written
for DuckDB and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def oracle_statements() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("lakestage.plans") / "sql"
    return {
        item.name[: -len(".sql")]: item.read_text(encoding="utf-8")
        for item in sorted(folder.iterdir(), key=lambda p: p.name)
        if item.name.endswith(".sql")
    }
