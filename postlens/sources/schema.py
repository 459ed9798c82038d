"""The schema of the landed archive, found in one pass over its lines.

Each task notes the kinds of value that it sees at each path, and one aggregate
brings the notes together.  A path with several kinds is text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions.json import one_object
from postlens.functions.plan import fence
from postlens.sources.archive import closed_lines, is_blank

#: A bit for each kind of JSON value; nulls have none.
KINDS = ("boolean", "integer", "number", "string", "object", "array")
BOOLEAN, INTEGER, NUMBER, STRING, OBJECT, ARRAY = (1 << i for i in range(len(KINDS)))


def kind_of(value: object) -> int:
    """The bit of a parsed value's kind."""
    if value is None:
        return 0
    kinds = {bool: BOOLEAN, int: INTEGER, float: NUMBER, str: STRING, dict: OBJECT, list: ARRAY}
    return kinds[type(value)]


def paths(post: dict) -> dict[tuple[str, ...], int]:
    """The kinds found at each path of a post; ``[]`` stands for the elements of an array."""
    found: dict[tuple[str, ...], int] = {}
    waiting: list[tuple[tuple[str, ...], object]] = [((name,), value) for name, value in post.items()]
    while waiting:
        path, value = waiting.pop()
        found[path] = found.get(path, 0) | kind_of(value)
        if isinstance(value, dict):
            waiting += [((*path, f".{name}"), own) for name, own in value.items()]
        elif isinstance(value, list):
            waiting += [((*path, "[]"), own) for own in value]
    return found


def _reject(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON")


def _noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per path: the kinds and the number of lines with a value, over all lines of a task."""
    notes: dict[tuple[str, ...], list[int]] = {}
    for batch in batches:
        for line in batch.column(0).to_pylist():
            try:
                post = json.loads(line, parse_constant=_reject)
            except (ValueError, RecursionError):
                continue
            for path, kinds in paths(post).items() if isinstance(post, dict) else ():
                note = notes.setdefault(path, [0, 0])
                note[0] |= kinds
                note[1] += kinds > 0
    rows = [list(notes), [k for k, _ in notes.values()], [n for _, n in notes.values()]]
    kinds = (pa.list_(pa.string()), pa.int32(), pa.int64())
    yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, kinds, strict=True)], names=["steps", "kinds", "lines"])


def _type_name(kinds: Column) -> Column:
    out = F.when(kinds == 0, "null").when(kinds == INTEGER | NUMBER, "number")
    for i, name in enumerate(KINDS):
        out = out.when(kinds == 1 << i, name)
    return out.otherwise("string")


def archive_schema(archive_lines: DataFrame) -> DataFrame:
    """One row per field of the posts in closed files: its path, type and number of lines with a value.

    Nothing is listed below a path that holds several kinds.  A path with nulls
    alone has the type ``null``.  Lines that are no JSON object are left out.
    """
    lines = closed_lines(archive_lines).where(~is_blank(F.col("line"))).select("line")
    notes = lines.mapInArrow(_noted, "steps array<string>, kinds int, lines long")
    fields = notes.groupBy("steps").agg(F.bit_or("kinds").alias("kinds"), F.sum("lines").alias("lines"))
    mixed = fields.where(~F.col("kinds").isin(0, *(1 << i for i in range(len(KINDS))), INTEGER | NUMBER)).select(F.col("steps").alias("above"))
    above = F.transform(F.sequence(F.lit(0), F.size("steps") - 1), lambda n: F.slice("steps", 1, n))
    hidden = fields.select("steps", F.explode(above).alias("above")).join(mixed, "above", "left_semi").select("steps").distinct()
    kept = fields.join(hidden, "steps", "left_anti")
    return kept.select(F.array_join("steps", "").alias("path"), _type_name(F.col("kinds")).alias("type"), "lines")


def spark_schema(fields: list[tuple[str, str]]) -> T.StructType:
    """The Spark schema of (path, type) pairs.

    Integers may be ids of any length, so they are decimals; fields without a
    value are text.
    """
    types = dict(fields)
    below: dict[str, list[str]] = {}
    for path in sorted(types):
        if not path.endswith("[]"):
            head, dot, name = path.rpartition(".")
            below.setdefault(head if dot else "", []).append(path)
    plain = {"boolean": T.BooleanType(), "integer": T.DecimalType(38, 0), "number": T.DoubleType()}

    def build(path: str) -> T.DataType:
        kind = types.get(path, "null")
        if kind == "array":
            return T.ArrayType(build(f"{path}[]"))
        if kind == "object" and path in below:
            return struct(path)
        return plain.get(kind, T.StringType())

    def struct(path: str) -> T.StructType:
        return T.StructType([T.StructField(own[len(path) + 1 if path else 0 :], build(own)) for own in below.get(path, [])])

    return struct("")


def typed_posts(archive_lines: DataFrame, fields: DataFrame) -> DataFrame:
    """The archived posts with all fields typed by what :func:`archive_schema` found."""
    found = [(r.path, r.type) for r in fields.select("path", "type").collect()]  # as many as a post has fields
    lines = closed_lines(archive_lines).where(~is_blank(F.col("line")))
    post = F.get(one_object(F.col("line"), spark_schema(found)), F.lit(0))
    return fence(lines.select(post.alias("post"))).where("post is not null").select("post.*")
