"""The library and its tests stand alone."""

import ast
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def imported_modules(path: Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names |= {a.name.split(".")[0] for a in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_every_sql_file_sits_beside_library_code():
    for sql in ROOT.rglob("*.sql"):
        assert sql.parent.parts[-2:][0] == "livearrivals" or "livearrivals" in sql.parts, sql
        assert any(sql.parent.glob("*.py")), sql
