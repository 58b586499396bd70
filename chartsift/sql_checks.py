"""Independent DuckDB SQL reference implementations of the jobs, used to verify the Spark results.

Each package has one script per job in its ``sql`` directory. A script expects a site's tables as views with
the same names, plus the views in ``sql/definitions.sql``, which it may override before its query.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("plans", "reports", "streaming")
_VIEW = re.compile(
    r"^CREATE (?:OR REPLACE )?VIEW (\w+) AS\n(.*?);$", re.DOTALL | re.MULTILINE
)


def load_shared_views() -> dict[str, str]:
    """Return the query for each shared view, keyed by view name, in dependency order."""
    return dict(
        _VIEW.findall(
            (resources.files("chartsift") / "sql" / "definitions.sql").read_text(
                encoding="utf-8"
            )
        )
    )


def scripts() -> dict[str, str]:
    """Return the SQL scripts, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in sorted(
            (resources.files("chartsift") / package / "sql").iterdir(), key=str
        )
    }


def build_duckdb_statements() -> dict[str, str]:
    """Convert each script to a single read-only query, with the views inlined as common table expressions."""
    shared_views = load_shared_views()

    def inline_views(script: str) -> str:
        ctes = ",\n".join(
            f"{name} AS (\n{query}\n)"
            for name, query in (shared_views | dict(_VIEW.findall(script))).items()
        )
        return f"WITH {ctes}\nSELECT * FROM (\n{_VIEW.sub('', script)})"

    return {name: inline_views(script) for name, script in scripts().items()}
