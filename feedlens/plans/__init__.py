"""Jobs: each reads a folder of tables, runs one analysis and returns its result.

A job takes ``(spark, folder)`` plus keyword parameters whose defaults are
the report's usual settings.  Jobs whose output is a maintained table (ingest,
cube, outboxes) write it under :func:`feedlens.sources.sinks.output_root` and
return the rows they wrote, read back from storage.

Some jobs ship a DuckDB statement that states the same result over the same
tables (``<job>.sql`` beside this file); :func:`reference_sql` returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement computing job ``name`` with its default parameters."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def available_sql() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
