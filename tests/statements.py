"""DuckDB SQL reference implementations of the queries, used to verify the Spark jobs in tests.

Each statement is a file in its package's ``sql`` directory, named after the result it computes.
A ``-- uses: a, b`` line declares the other statements it depends on.
"""

import re
from collections.abc import Iterable
from pathlib import Path

import supplyops

PACKAGE_DIR = Path(supplyops.__file__).parent


class SqlStatements:
    """Registry of the SQL files under the given root directories, keyed by file stem."""

    def __init__(self, roots: Iterable[Path] = (PACKAGE_DIR,)):
        self._texts = {
            file.stem: file.read_text("utf-8")
            for root in roots
            for file in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        """Return the statement with its dependencies inlined as CTEs, so it needs only the raw tables."""
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{self._texts[cte]})"
            for cte in self._with_used(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _with_used(self, name: str) -> list[str]:
        dependencies = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses: (.*)$", self._texts[name], re.MULTILINE)),
        )
        return list(
            dict.fromkeys(
                [*(cte for dep in dependencies for cte in self._with_used(dep)), name]
            )
        )
