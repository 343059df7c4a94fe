"""Reference implementations of some jobs in plain DuckDB SQL, used by the tests to verify job output."""

from importlib.resources import files


def load_statement(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
