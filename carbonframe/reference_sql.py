"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file sits beside the operator module that computes the
query and is written for DuckDB over the source tables registered as views
under their own names. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = [
    "carbonframe.operators",
    "carbonframe.plans",
    "carbonframe.functions",
    "carbonframe.sources",
    "carbonframe.streaming",
]


def all_reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))


def reference_sql(name: str) -> str:
    return all_reference_sql()[name]
