"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<name>.sql`` file holds one query over the raw tables, registered as
views under their own names. A first line ``-- uses: a, b`` names other files
whose results the query reads as if they were tables; ``reference_sql``
inlines them as common table expressions, in dependency order. The SQL is a
test oracle for the Spark jobs, not part of how they run.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).parent


@lru_cache(maxsize=None)
def _source(name: str) -> tuple[tuple[str, ...], str]:
    text = (_DIR / f"{name}.sql").read_text()
    lines = text.strip().splitlines()
    uses: tuple[str, ...] = ()
    if lines and lines[0].startswith("-- uses:"):
        uses = tuple(u.strip() for u in lines[0][len("-- uses:"):].split(",") if u.strip())
        lines = lines[1:]
    return uses, "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _source(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The self-contained SQL of ``name``, with its building blocks inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _source(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_source(d)[1]}\n)" for d in deps)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
