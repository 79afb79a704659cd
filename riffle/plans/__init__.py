"""The jobs: each a function of ``(spark, data_dir, ...)`` returning a DataFrame.

Beside the modules, ``sql/`` holds a plain-SQL statement of what a job returns, over the
input tables registered as views under their own names, wherever plain SQL can say it. The
tests run those statements in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources

# Placeholders for definitions shared by several statements, and the files holding them.
_SHARED = {"{{canonical_plays}}": "_canonical_plays.sql", "{{alias_closure}}": "_alias_closure.sql",
           "{{rule_scores}}": "_rule_scores.sql", "{{observations}}": "_observations.sql",
           }


def reference_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns, with shared definitions inlined."""
    folder = resources.files(__package__) / "sql"
    text = (folder / f"{name}.sql").read_text()
    for marker, fragment in _SHARED.items():
        if marker in text:
            text = text.replace(marker, (folder / fragment).read_text().strip())
    return text


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
