"""What the queries return, stated independently in DuckDB SQL over the input tables. The tests compare the two.

The SQL favours the obvious formulation over the scalable one. To spare repetition, a file may begin with
``-- uses: a, b`` to read other files as tables, and ``@name(column)`` stands for ``expressions/name.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_PATTERN = re.compile(r"@(\w+)\(([^()]*)\)")


class SqlRegistry:
    """The SQL files of this folder and of ``more_folders``, by name, each as one complete statement."""

    def __init__(self, *more_folders: Path):
        files = (
            path
            for folder in (_SQL_DIR, *more_folders)
            for path in folder.rglob("*.sql")
        )
        self._texts = {
            path.stem: path.read_text(encoding="utf-8").strip() for path in files
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        steps = ",\n".join(
            f"{step} AS (\n{self._expand(self._texts[step])}\n)"
            for step in self._steps(name)
        )
        return f"WITH {steps}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        """``name`` preceded by everything that it uses."""
        used = [
            other
            for line in _USES_PATTERN.findall(self._texts[name])
            for other in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [*(step for other in used for step in self._steps(other)), name]
            )
        )

    def _expand(self, text: str) -> str:
        def fill(call: re.Match) -> str:
            body = self._texts[call[1]]
            for number, argument in enumerate(call[2].split(", "), start=1):
                body = body.replace(f"${number}", argument)
            return f"({self._expand(body)})"

        return _MACRO_PATTERN.sub(fill, text)
