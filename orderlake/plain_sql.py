"""Each query once more as plain DuckDB SQL over the source tables, so that two engines can check each other.

The statements lie in the ``sql`` folder beside the code that they restate, and may select from each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from pathlib import Path

_SOURCE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(*more_folders: Path) -> dict[str, str]:
    """Every statement under its name, made self-contained by putting those it selects from in front."""
    folders = (Path(__file__).parent, *more_folders)
    texts = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in sorted(folder.rglob("*.sql"))
    }

    def complete(name: str) -> str:
        parts = ",\n".join(
            f"{part} AS (\n{texts[part]})"
            for part in dict.fromkeys(_resolve_dependencies(name, texts))
        )
        return f"WITH {parts}\nSELECT * FROM {name}"

    return {name: complete(name) for name in texts}


def _resolve_dependencies(name: str, texts: Mapping[str, str]) -> Iterator[str]:
    for other in _SOURCE_NAME.findall(texts[name]):
        if other in texts:
            yield from _resolve_dependencies(other, texts)
    yield name
