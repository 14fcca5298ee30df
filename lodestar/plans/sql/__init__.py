"""DuckDB SQL that states exactly what each analysis returns.

One ``<query>.sql`` file per analysis, written over views named after the raw
tables.  The test suite runs these against the Spark results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the analyses that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of analysis ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
