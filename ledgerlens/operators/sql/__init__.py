"""Reference SQL for the queries whose result SQL can state exactly.

Each ``<name>.sql`` file computes, in plain window and join form with default
parameters, what the job of the same name returns; the tests run it with DuckDB over the
same Parquet tables and compare.
"""

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
