"""Reference SQL for the queries, run in DuckDB against views named after the tables.

The statements live in each package's ``sql`` folder. They define each query's result as directly as
possible, without regard for scale, and the tests validate the Spark jobs against them.
"""

from importlib.resources import files

PACKAGES = ("reports", "plans", "audits", "analytics", "models", "streaming")


def load_statements(package: str) -> dict[str, str]:
    """Load a package's SQL statements, keyed by the function name in its ``queries`` module."""
    scripts = sorted(
        (files(f"tillroll.{package}") / "sql").iterdir(), key=lambda file: file.name
    )
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in scripts
    }
