"""The inferred schema of the archive, against a plain walk over all lines."""

import json
from decimal import Decimal

import pandas as pd
from postlens.sources import schema

NAMES = {bool: "boolean", int: "integer", float: "number", str: "string", dict: "object", list: "array"}


def plain(lines):
    """(path, type, lines) of every field; the walk is recursive and keeps all values."""
    kinds, seen = {}, {}

    def walk(path, value, line):
        kinds.setdefault(path, set())
        if value is not None:
            kinds[path].add(NAMES[type(value)])
            seen.setdefault(path, set()).add(line)
        if isinstance(value, dict):
            for k, v in value.items():
                walk(f"{path}.{k}", v, line)
        if isinstance(value, list):
            for v in value:
                walk(f"{path}[]", v, line)

    for i, line in enumerate(lines):
        try:
            post = json.loads(line)
        except ValueError:
            continue
        for k, v in post.items() if isinstance(post, dict) else ():
            walk(k, v, i)
    name = lambda own: "null" if not own else "number" if own == {"integer", "number"} else min(own) if len(own) == 1 else "string"
    types = {p: name(own) for p, own in kinds.items()}
    mixed = [p for p, own in kinds.items() if types[p] == "string" and own != {"string"}]
    hidden = {p for p in types for m in mixed if p.startswith((f"{m}.", f"{m}[]"))}
    return {(p, t, len(seen.get(p, ()))) for p, t in types.items() if p not in hidden}


def archive(spark, lines):
    return spark.createDataFrame([("c.1234567890123", i, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")


def test_mixed_types_and_typed_posts(spark):
    posts = [
        {"id": 12345678901234567890, "n": 1, "mix": {"deep": {"x": 1}}, "tags": [], "Name": "a", "at": {"x": [1, 2.5], "y": None}, "list": [{"t": "a"}, None, {"u": True}]},
        {"id": 7, "n": 2.5, "mix": "text", "tags": [], "none": None, "at": None, "list": [], "grid": [[1], [2, 3]]},
    ]
    lines = [*map(json.dumps, posts), json.dumps(posts[0]), "", "{", "[1]", '{"n": NaN}']
    table = archive(spark, lines)
    fields = schema.archive_schema(table)
    found = {r.path: (r.type, r.lines) for r in fields.collect()}
    assert {(p, *v) for p, v in found.items()} == plain(lines[:-1])
    assert found["mix"] == ("string", 3) and "mix.deep" not in found and "mix.deep.x" not in found and "tags[]" not in found
    typed = schema.typed_posts(table, fields)
    assert typed.count() == 3
    rows = {r.id: r for r in typed.collect()}
    assert rows[Decimal(12345678901234567890)].at.x == [1.0, 2.5] and rows[7].n == 2.5 and rows[7].grid == [[1], [2, 3]]
    assert json.loads(rows[Decimal(12345678901234567890)].mix) == {"deep": {"x": 1}}
    assert schema.archive_schema(archive(spark, [""])).count() == 0
