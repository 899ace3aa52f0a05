"""Reference SQL for cross-checking query results on a second engine (DuckDB).

Each statement is a ``.sql`` file named after its query and stored next to the query's code. It reads the exports
as views named after their files, and may use the CTEs in ``cleaned_tables.sql``.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def prepend_cleaning_ctes(statement: str) -> str:
    """Prepend the shared cleaning CTEs to make a statement self-contained."""
    ctes = (_PACKAGE / "cleaned_tables.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{statement})"


def load_crosscheck_statements() -> dict[str, str]:
    """Load the self-contained reference SQL for every query that has it, keyed by query name."""
    sql_files = sorted(
        path
        for folder in ("plans", "streaming")
        for path in (_PACKAGE / folder).rglob("*.sql")
    )
    return {
        path.stem: prepend_cleaning_ctes(path.read_text(encoding="utf-8"))
        for path in sql_files
    }
