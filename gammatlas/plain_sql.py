"""Reference DuckDB SQL queries over the input tables, used to verify job results.

The queries share no code with the jobs and are written for simplicity rather than scale.
"""

from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load the reference SQL for every job that has it, keyed by job name."""
    sql_dirs = (
        files("gammatlas") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
    }
