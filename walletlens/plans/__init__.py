"""Named reports and jobs: each reads the warehouse tables from a folder.

``reference_sql(name)`` returns the DuckDB SQL kept beside the reports as an
independent statement of what a report returns; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``plans/sql/<name>.sql``, after the definition of ``rfm_customers`` if it selects from it."""
    folder = resources.files("walletlens.plans").joinpath("sql")
    text = folder.joinpath(f"{name}.sql").read_text()
    if "rfm_customers" in text:
        return folder.joinpath("shared", "rfm_customers.sql").read_text() + text
    return text


def reference_sql_names() -> list[str]:
    folder = resources.files("walletlens.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
