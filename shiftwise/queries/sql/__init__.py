"""DuckDB SQL equivalents of selected queries, written against views named after the source tables."""

from importlib import resources


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL equivalent."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for the query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
