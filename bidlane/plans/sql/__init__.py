"""The jobs' results stated a second time in plain DuckDB SQL, against which the tests compare them.

Each file holds one query. A line `-- uses: a, b` makes other files available to it as relations of those names.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statements(*more_folders: Path) -> dict[str, str]:
    """A self-contained statement for each SQL file here and in `more_folders`, by the file's name."""
    files = (
        file
        for folder in (Path(__file__).parent, *more_folders)
        for file in sorted(folder.glob("*.sql"))
    )
    texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def with_sources(name: str) -> list[str]:
        used = (
            source
            for line in _USES_PATTERN.findall(texts[name])
            for source in line.split(", ")
        )
        return list(
            dict.fromkeys(
                [*(each for source in used for each in with_sources(source)), name]
            )
        )

    def statement(name: str) -> str:
        relations = ",\n".join(
            f"{each} AS (\n{texts[each]})" for each in with_sources(name)
        )
        return f"WITH {relations}\nSELECT * FROM {name}"

    return {name: statement(name) for name in texts}
