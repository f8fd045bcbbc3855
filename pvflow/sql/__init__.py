"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file is a standalone statement over views named after the
feed tables (``plants``, ``inverters``, ``generation``, ``weather``).  The
placeholder ``{feeds}`` stands for the shared common table expressions in
``parsed_feeds.sql`` (parsed feeds, raw, clean and daylight rows).  The test
suite runs each statement in DuckDB and compares its rows with the Spark
query's rows.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def shared_ctes() -> str:
    """The shared common table expressions (without ``WITH``) that ``{feeds}`` stands for."""
    return _text("parsed_feeds").strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = _text(name)
    if "{feeds}" in body:
        body = body.replace("{feeds}", shared_ctes())
    return body


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and entry.name != "parsed_feeds.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)
