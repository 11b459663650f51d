"""DuckDB SQL that states independently what each query returns.

Each ``<name>.sql`` file computes one table from the raw tables (registered
as views named ``price_cells``, ``trend_rows`` and ``landed_files``) or from
other such files. A first line ``-- uses: a, b`` names the files it reads;
:func:`reference_sql` inlines them as common table expressions, so the
result is one self-contained statement. The statements are written
brute-force (explicit calendars, self-joins for lags) so that they check the
Spark plans rather than mirror them.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _body(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _body(name).splitlines()[0] if _body(name) else ""
    if not first.startswith("-- uses:"):
        return []
    return [d.strip() for d in first.removeprefix("-- uses:").split(",") if d.strip()]


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(name):
        if dep not in seen:
            _ordered(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def available() -> list[str]:
    return sorted(
        p.name.removesuffix(".sql") for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """One DuckDB statement computing ``name``, with its dependencies inlined."""
    order = _ordered(name, [])
    ctes = [f"{dep} AS (\n{_body(dep)}\n)" for dep in order[:-1]]
    ctes.append(f"result AS (\n{_body(name)}\n)")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
