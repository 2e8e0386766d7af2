"""Independently written SQL statements of the reports, for checking them.

Each report with an exactly stated result has a DuckDB SQL file in
``campuslens/plans/sql/`` named after the report.  The statements read the
source tables by name and state the result directly from the report's
definition, without sharing code with the Spark plans; the test suite runs
both and compares the rows.

Files may use ``${name}`` parameters (substituted from keyword arguments)
and ``@{other}`` or ``@{other:param=value}`` to splice in another report's
statement as a parenthesised sub-query.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"@\{(\w+)(?::([^}]*))?\}")


def available() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, **params) -> str:
    """The reference statement of report ``name`` with ``params`` filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    text = Template(text).substitute({k: str(v) for k, v in params.items()}) \
        if "${" in text else text

    def splice(match: re.Match) -> str:
        sub_params = dict(params)
        for pair in filter(None, (match.group(2) or "").split(";")):
            key, _, value = pair.partition("=")
            sub_params[key.strip()] = value.strip()
        return "(\n" + reference_sql(match.group(1), **sub_params) + "\n)"

    return _INCLUDE.sub(splice, text).rstrip().rstrip(";")
