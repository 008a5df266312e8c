"""DuckDB SQL reference implementations of selected corpus queries, used by the tests to verify results."""

from pathlib import Path


def load_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
