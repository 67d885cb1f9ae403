"""Reference SQL for the jobs, in plain (DuckDB-compatible) SQL over the source tables.

Each ``lumbung/plans/sql/<job>.sql`` states what one job returns, written
independently of the DataFrame code; the tests run both and compare.  A file
may start with ``-- uses: a, b`` to reuse other files as common table
expressions (a dimension inside a fact, say); they are inlined in order.
"""

from __future__ import annotations

from importlib import resources

_PREFIX = "-- uses:"


def _text(name: str) -> str:
    return resources.files("lumbung.plans").joinpath("sql", f"{name}.sql").read_text()


def _body(name: str) -> str:
    """The SQL without its ``-- uses:`` line."""
    lines = _text(name).strip().splitlines()
    if lines and lines[0].startswith(_PREFIX):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(_PREFIX):
        return []
    return [u.strip() for u in first[len(_PREFIX):].split(",") if u.strip()]


def _closure(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def reference_sql(name: str) -> str:
    """The self-contained SQL of job ``name``, with its dependencies as CTEs."""
    deps: list[str] = []
    _closure(name, deps)
    body = _body(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("lumbung.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
