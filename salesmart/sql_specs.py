"""Reference SQL for the queries, used to validate their results against another engine.

Each package keeps its statements in ``sql/<query>.sql``, in DuckDB's dialect. A statement can
reference input tables and other statements by name. ``<name>_before_<yyyymmdd>`` is a snapshot of
that result, computed from only the raw records ingested before the given date.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from salesmart.model import INGESTED_AT_COLUMN, INPUT_SCHEMAS

_TABLE_REF_PATTERN = re.compile(r"\b(FROM|JOIN) (\w+)")
_SNAPSHOT_NAME_PATTERN = re.compile(r"(\w+)(_before_(\d{4})(\d{2})(\d{2}))")


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in files}


def _resolve_statement(name: str) -> str | None:
    snapshot_match = _SNAPSHOT_NAME_PATTERN.fullmatch(name)
    if not snapshot_match:
        return statements().get(name)
    base_name, suffix, *date_parts = snapshot_match.groups()
    if base_name in INPUT_SCHEMAS:
        cutoff_filter = f" WHERE {INGESTED_AT_COLUMN} < DATE '{'-'.join(date_parts)}'"
        return f"SELECT * FROM {base_name}" + (
            cutoff_filter if INGESTED_AT_COLUMN in INPUT_SCHEMAS[base_name] else ""
        )

    def add_snapshot_suffix(table_ref: re.Match[str]) -> str:
        is_known_table = table_ref[2] in statements() or table_ref[2] in INPUT_SCHEMAS
        return table_ref[0] + suffix if is_known_table else table_ref[0]

    return _TABLE_REF_PATTERN.sub(add_snapshot_suffix, statements()[base_name])


def build_standalone_sql(name: str) -> str:
    """Build a query over only the input tables, inlining the statement's dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _resolve_statement(cte_name)
        if sql and cte_name not in ctes:
            for _, dependency in _TABLE_REF_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    if name not in ctes:
        raise KeyError(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
