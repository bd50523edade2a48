"""DuckDB statements that restate what the jobs return, by job name.

They are used to cross-check the Spark jobs against a second engine on the
same tables (registered as views under their table names).
"""

from __future__ import annotations

from millwright.plans.changes_sql import change_statements
from millwright.plans.factory_sql import factory_statements


def all_statements() -> dict[str, str]:
    out: dict[str, str] = {}
    out.update(factory_statements())
    out.update(change_statements())
    return out
