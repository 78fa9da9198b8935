"""JSON helpers.

``canonical_json`` writes a document with keys sorted at every level and no insignificant
white space while keeping every scalar token exactly as written in the source (Spark's
variant ``to_json`` sorts keys too, but rewrites numbers such as ``1e-07`` → ``1.0E-7``).
It runs inside an Arrow-batched pandas UDF; the hash itself is Spark's ``sha2``.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_NUMBER = re.compile(r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?")
_WS = " \t\n\r"


def _skip(s: str, i: int) -> int:
    while i < len(s) and s[i] in _WS:
        i += 1
    return i


def _string(s: str, i: int) -> int:
    """Index just past the string token starting at ``s[i] == '"'``."""
    i += 1
    while True:
        c = s[i]
        if c == "\\":
            i += 2
        elif c == '"':
            return i + 1
        elif c < " ":
            raise ValueError("control character in string")
        else:
            i += 1


def _value(s: str, i: int) -> tuple[str, int]:
    c = s[i]
    if c == "{":
        i = _skip(s, i + 1)
        members = []
        if s[i] == "}":
            return "{}", i + 1
        while True:
            if s[i] != '"':
                raise ValueError("object key expected")
            end = _string(s, i)
            raw_key = s[i:end]
            i = _skip(s, end)
            if s[i] != ":":
                raise ValueError("':' expected")
            v, i = _value(s, _skip(s, i + 1))
            members.append((json.loads(raw_key), raw_key, v))
            i = _skip(s, i)
            if s[i] == ",":
                i = _skip(s, i + 1)
            elif s[i] == "}":
                i += 1
                break
            else:
                raise ValueError("',' or '}' expected")
        members.sort(key=lambda m: m[0])
        return "{" + ",".join(f"{k}:{v}" for _, k, v in members) + "}", i
    if c == "[":
        i = _skip(s, i + 1)
        items = []
        if s[i] == "]":
            return "[]", i + 1
        while True:
            v, i = _value(s, i)
            items.append(v)
            i = _skip(s, i)
            if s[i] == ",":
                i = _skip(s, i + 1)
            elif s[i] == "]":
                i += 1
                break
            else:
                raise ValueError("',' or ']' expected")
        return "[" + ",".join(items) + "]", i
    if c == '"':
        end = _string(s, i)
        return s[i:end], end
    for lit in ("true", "false", "null"):
        if s.startswith(lit, i):
            return lit, i + len(lit)
    m = _NUMBER.match(s, i)
    if m and m.end() > i:
        return m.group(0), m.end()
    raise ValueError(f"unexpected character at {i}")


def canonical_json(text: str | None) -> str | None:
    """Canonical text of a JSON document, or None when it does not parse."""
    if text is None:
        return None
    try:
        i = _skip(text, 0)
        out, i = _value(text, i)
        if _skip(text, i) != len(text):
            return None
        return out
    except (ValueError, IndexError):
        return None


# Ship this module's code to Python workers by value, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(T.StringType())
def _canonical_udf(s: pd.Series) -> pd.Series:
    return s.map(canonical_json)


def canonical_json_col(c) -> Column:
    return _canonical_udf(F.col(c) if isinstance(c, str) else c)


def json_hash(c) -> Column:
    """Lower-case hex SHA-256 of the canonical JSON text."""
    return F.sha2(canonical_json_col(c), 256)


def _scan(s: str, i: int):
    """(kind, start, end, children) of the value at ``s[i]``; objects keep member order."""
    c = s[i]
    if c == "{":
        start, i = i, _skip(s, i + 1)
        members = []
        if s[i] == "}":
            return "object", start, i + 1, members
        while True:
            if s[i] != '"':
                raise ValueError("object key expected")
            end = _string(s, i)
            key = json.loads(s[i:end])
            i = _skip(s, end)
            if s[i] != ":":
                raise ValueError("':' expected")
            child = _scan(s, _skip(s, i + 1))
            members.append((key, child))
            i = _skip(s, child[2])
            if s[i] == ",":
                i = _skip(s, i + 1)
            elif s[i] == "}":
                return "object", start, i + 1, members
            else:
                raise ValueError("',' or '}' expected")
    if c == "[":
        start, i = i, _skip(s, i + 1)
        items = []
        if s[i] == "]":
            return "array", start, i + 1, items
        while True:
            child = _scan(s, i)
            items.append(child)
            i = _skip(s, child[2])
            if s[i] == ",":
                i = _skip(s, i + 1)
            elif s[i] == "]":
                return "array", start, i + 1, items
            else:
                raise ValueError("',' or ']' expected")
    if c == '"':
        return "string", i, _string(s, i), None
    for lit in ("true", "false", "null"):
        if s.startswith(lit, i):
            return lit, i, i + len(lit), None
    m = _NUMBER.match(s, i)
    if m and m.end() > i:
        return "number", i, m.end(), None
    raise ValueError(f"unexpected character at {i}")


def _document(s: str):
    i = _skip(s, 0)
    node = _scan(s, i)
    if _skip(s, node[2]) != len(s):
        raise ValueError("trailing text")
    return node


def _cell(s: str, node) -> str | None:
    kind, start, end, _ = node
    if kind == "null":
        return None
    if kind == "string":
        return json.loads(s[start:end])
    return s[start:end]


def _record(s: str, node) -> list[dict]:
    return [{"k": k, "v": _cell(s, child)} for k, child in node[3]]


def json_records(text: str | None, fmt: str | None) -> list | None:
    """Records of a landed JSON document (a list of objects, or an object whose ``data`` member
    is one) or of JSON lines (one object per non-blank line). Each record is a list of
    ``{"k": key, "v": text}`` in file order; strings are decoded, numbers keep their source text,
    null is None. None when the document does not have that shape."""
    if text is None:
        return None
    try:
        if fmt == "jsonl":
            out = []
            for line in text.split("\n"):
                if not line.strip():
                    continue
                node = _document(line)
                if node[0] != "object":
                    return None
                out.append(_record(line, node))
            return out
        node = _document(text)
        if node[0] == "object":
            data = [child for k, child in node[3] if k == "data"]
            if not data:
                return None
            node = data[-1]
        if node[0] != "array" or any(item[0] != "object" for item in node[3]):
            return None
        return [_record(text, item) for item in node[3]]
    except (ValueError, IndexError):
        return None


@pandas_udf(T.ArrayType(T.ArrayType(T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())]))))
def _records_udf(text: pd.Series, fmt: pd.Series) -> pd.Series:
    return pd.Series([json_records(t, f) for t, f in zip(text, fmt)])


def json_records_col(text, fmt) -> Column:
    return _records_udf(F.col(text) if isinstance(text, str) else text, F.col(fmt) if isinstance(fmt, str) else fmt)
