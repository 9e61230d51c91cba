"""DuckDB statements of what the packaged jobs return, for cross-checking them.

Each ``tidemark/plans/<job>.sql`` file is written independently of the Spark code (join
chains where Spark aggregates, lag chains where Spark uses frames, integer arithmetic
where Spark uses decimals) over the tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
