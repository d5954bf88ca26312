"""Jobs over a folder of source tables: each takes ``(spark, source_dir, **params)``.

A job reads the tables it needs from ``source_dir``, runs the operators and
returns a DataFrame; jobs that publish tables write them under a new folder
of the session's shared checkpoint folder (:func:`accountlens.session.work_dir`).

Some jobs have a reference query in DuckDB SQL beside their module
(``<job>.sql``), stating independently what the job returns over the same
tables registered as views; :func:`reference_sql` loads it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB reference query of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference query."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
