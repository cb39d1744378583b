"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each file computes one query over the landed tables (registered as views under
their table names).  A file may start with ``-- uses: a, b`` to build on other
files; :func:`reference_sql` inlines those as common table expressions.  The
load-time column (``datepartition``) is left out, since SQL cannot know it.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.M)


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` with its dependencies inlined."""
    text = _text(name)
    deps: list[str] = []

    def collect(n: str) -> None:
        m = _USES.search(_text(n))
        for d in (x.strip() for x in m.group(1).split(",")) if m else []:
            collect(d)
            if d not in deps:
                deps.append(d)

    collect(name)
    if not deps:
        return text
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n) AS result"
