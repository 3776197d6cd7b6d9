"""Reference SQL (DuckDB dialect) that states what a query returns, used by the tests
to check the Spark plans against an independent formulation over the same tables.

``sql/common_ctes.sql`` holds shared common table expressions; ``sql/<name>.sql`` is
the query itself and may add CTEs of its own by starting with ``WITH``.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str | None:
    f = resources.files("loginlens.plans").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    d = resources.files("loginlens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir()
                  if p.name.endswith(".sql") and p.name != "common_ctes.sql")


def reference_sql(name: str) -> str | None:
    """Complete SQL text of query ``name``, or None when it has none."""
    body = _read(name)
    return None if body is None else with_common_ctes(body)


def with_common_ctes(body: str) -> str:
    """Prefix a query with the shared common table expressions."""
    common = "\n".join(line for line in _read("common_ctes").splitlines()
                       if not line.lstrip().startswith("--"))
    body = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).strip()
    if body[:4].upper() == "WITH":
        return f"WITH {common},\n{body[4:].lstrip()}"
    return f"WITH {common}\n{body}"
