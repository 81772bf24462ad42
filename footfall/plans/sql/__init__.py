"""What each query returns, stated in plain DuckDB SQL with no regard for scale. The tests compare the two.

``NAME.sql`` states the query of that name. It may use the relations in ``shared/relations.sql``,
and ``@rule(column)`` stands for the expression in ``shared/rule.sql`` with ``column`` in place of ``$1``.
"""

import re
from importlib.resources import files

_MACRO_PATTERN = re.compile(r"@(\w+)\(([\w.]+)\)")


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def expand_macros(select: str) -> str:
    """``select`` as one self-contained statement over views named like the tables."""
    text = f"{_read_sql('shared/relations')}SELECT * FROM (\n{select})"
    return _MACRO_PATTERN.sub(
        lambda use: f"(\n{_read_sql(f'shared/{use[1]}').replace('$1', use[2])})", text
    )


def load_statement(name: str) -> str:
    """The expanded statement of the query ``name``."""
    return expand_macros(_read_sql(name))
