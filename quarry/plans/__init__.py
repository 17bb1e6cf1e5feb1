"""Runnable jobs: each reads its input tables from a data folder and returns the
result DataFrame.  Reference SQL for a job, where its result can be stated in
SQL, sits beside the job as ``<job>.sql`` and is what the tests compare with."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL file ``<name>.sql`` shipped with the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
