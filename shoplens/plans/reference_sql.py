"""DuckDB reference SQL for the batch analyses, one ``sql/<name>.sql`` file per analysis.

A file may include another analysis's query as a subquery with ``{read_ad_clicks}``,
``{read_actions}``, ``{read_access_log}`` or ``{read_user_json}``. The SQL runs over views named like the input
tables and states what each analysis returns, as an independent check of the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_INCLUDES = ("read_ad_clicks", "read_actions", "read_access_log", "read_user_json")


def _raw(name: str) -> str:
    return resources.files("shoplens.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def reference_sql(name: str) -> str:
    """The DuckDB SQL of analysis ``name``, with its includes expanded."""
    text = _raw(name)
    for inc in _INCLUDES:
        if "{" + inc + "}" in text:
            text = text.replace("{" + inc + "}", _raw(inc).strip())
    return text.strip()


def reference_names() -> list[str]:
    """Names of all analyses that have DuckDB SQL."""
    folder = resources.files("shoplens.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
