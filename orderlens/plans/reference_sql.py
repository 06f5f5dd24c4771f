"""Reference SQL (DuckDB dialect) that states what each job returns, for checking the Spark plans.

Every ``<query>.sql`` beside the job modules is the body of one query over the
tables ``order_lines``, ``partner_lines`` and ``products``.  Bodies read the
common-table expressions of ``order_line_chain.sql`` (``raw``, ``dedup``,
``parsed``, ``trimmed``, ``clean``, ``enriched``, ``fact``); a body may add its
own expressions by starting with a comma.
"""

from __future__ import annotations

from pathlib import Path

from orderlens.functions.text import WHITESPACE

HERE = Path(__file__).parent
CHAIN = "order_line_chain.sql"

# DuckDB expression for the white-space characters that text trimming removes.
WS_SQL = "(" + "||".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """Complete SQL for query ``name``."""
    chain = _strip_comments((HERE / CHAIN).read_text())
    body = _strip_comments((HERE / f"{name}.sql").read_text())
    return f"WITH {chain}\n{body}".replace("{WS}", WS_SQL)


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every job that has some, by job name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(HERE.glob("*.sql")) if p.name != CHAIN}
