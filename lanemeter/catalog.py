"""Registry of the library's queries and jobs, and the reference SQL for the queries."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

_PACKAGES = ("plans", "models", "jobs", "streaming")
_ROOT = Path(__file__).parent


def queries() -> dict[str, Callable]:
    """Return all `<name>_query(spark, data_dir)` functions, keyed by name."""
    return _find_functions_by_suffix("_query")


def jobs() -> dict[str, Callable]:
    """Return all `<name>_job(spark, ...)` functions, keyed by name."""
    return _find_functions_by_suffix("_job")


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _sql_files()


def sql(name: str) -> str:
    """Build a self-contained DuckDB statement from `<name>.sql` over views of the input tables.

    Each file declares the SQL files it depends on in a `-- uses:` line. These are prepended
    as common table expressions.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql_text = _sql_files()[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql_text, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql_text)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _ROOT.rglob("*.sql")}


def _find_functions_by_suffix(suffix: str) -> dict[str, Callable]:
    functions = {}
    for name in _PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for func_name, func in inspect.getmembers(module, inspect.isfunction):
                if func_name.endswith(suffix) and func.__module__ == module.__name__:
                    functions[func_name.removesuffix(suffix)] = func
    return dict(sorted(functions.items()))
