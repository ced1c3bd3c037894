"""Reference SQL for the mart's queries, used to test the DataFrame plans.

Each query with a plain-SQL statement of its result has a ``NAME.sql`` file
beside the module that builds it.  The files read the feed tables as views
named ``order_list``, ``freight_rates``, ``wh_capacities``, ``wh_costs``,
``products_per_plant``, ``plant_ports`` and ``put_events``, and may use
other queries' results by name; the first line ``-- uses: a, b`` lists them.
``statement(name)`` inlines those results as common table expressions, so
the text runs as one statement in DuckDB.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_PACKAGE = Path(__file__).parent.parent
_SQL_FOLDERS = [_PACKAGE / "plans", _PACKAGE / "sources", _PACKAGE / "sinks"]


@cache
def _body(name: str) -> tuple[tuple[str, ...], str]:
    for folder in _SQL_FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            text = path.read_text()
            break
    else:
        raise KeyError(f"no reference SQL for {name}")
    uses: tuple[str, ...] = ()
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first.removeprefix("-- uses:").split(",") if u.strip())
    body = "\n".join(line for line in text.splitlines() if not line.startswith("-- uses:")).strip().rstrip(";")
    return uses, body


def available() -> list[str]:
    names = set()
    for folder in _SQL_FOLDERS:
        names.update(p.stem for p in folder.glob("*.sql"))
    return sorted(names)


def _order(name: str, seen: list[str]) -> None:
    for dep in _body(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The query's reference SQL as one statement, dependencies inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
