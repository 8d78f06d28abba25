"""The four pipelines (trees, litter, roots, soil) and the site summary.

``sql/`` holds, for many of the published results, a plain SQL statement of what the
result is, over the raw tables as views named after them.  Tests run these on DuckDB
as an independent check of the Spark plans.  A statement may build on other results,
or on intermediate parts in ``sql/parts/``, by naming them on a line
``-- uses: name, ...``; ``reference_sql`` puts those in front as common table expressions.
"""

from __future__ import annotations

from importlib import resources

USES = "-- uses:"


def _read(folder) -> dict[str, str]:
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}


def _raw_sql() -> tuple[dict[str, str], dict[str, str]]:
    """Statements of published results, and intermediate parts they build on."""
    folder = resources.files(__package__).joinpath("sql")
    return _read(folder), _read(folder.joinpath("parts"))


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith(USES):
            return [n.strip() for n in line[len(USES):].split(",") if n.strip()]
    return []


def reference_sql() -> dict[str, str]:
    """Self-contained SQL per result name, with the results it builds on inlined."""
    results, parts = _raw_sql()
    raw = {**parts, **results}

    def order(name: str, seen: list[str]) -> list[str]:
        for dep in _uses(raw[name]):
            if dep not in seen:
                order(dep, seen)
                seen.append(dep)
        return seen

    out = {}
    for name, text in results.items():
        deps = order(name, [])
        if not deps:
            out[name] = text.strip()
            continue
        ctes = ",\n".join(f"{d} AS (\n{raw[d].strip()}\n)" for d in deps)
        out[name] = f"WITH {ctes}\nSELECT * FROM (\n{text.strip()}\n)"
    return out
