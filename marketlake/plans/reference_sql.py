"""Reference SQL for the jobs, one ``<job>.sql`` file each in ``sql/`` beside this module.

Each file states in DuckDB SQL, over the input tables registered as views under their
own names, what the job of the same name returns. The tests run both and compare. Files that
begin with ``-- continues`` go on from the steps of a file in ``sql/shared/``.
"""

from __future__ import annotations

from importlib import resources

CONTINUES = "-- continues "


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    folder = resources.files(__package__) / "sql"
    found = {}
    for file in sorted(folder.iterdir(), key=lambda file: file.name):
        if file.name.endswith(".sql"):
            text = file.read_text(encoding="utf-8")
            if text.startswith(CONTINUES):
                first, text = text.split("\n", 1)
                text = (folder / "shared" / first.removeprefix(CONTINUES)).read_text(encoding="utf-8") + text
            found[file.name.removesuffix(".sql")] = text
    return found
