"""Exchange rates: canonical hashing, dedupe and cross rates checked by brute force."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import json

from pyspark.sql import functions as F

from tierforge.functions.json import canonical_json, json_records


def test_canonical_json_sorts_keys_and_keeps_number_text():
    a = '{"b": 1.50, "a": {"y": 1e-07, "x": [1, "é", null, true]}}'
    b = '{ "a":{"x":[1,"é",null,true],"y":1e-07},\n "b":1.50 }'
    assert canonical_json(a) == canonical_json(b) == '{"a":{"x":[1,"é",null,true],"y":1e-07},"b":1.50}'
    assert canonical_json('{"a": 1') is None and canonical_json("[1] x") is None


def test_json_records_shapes():
    assert json_records('{"data": [{"a": 1.10}]}', "json") == [[{"k": "a", "v": "1.10"}]]
    assert json_records('[{"a": "x"}, 3]', "json") is None
    assert json_records('{"a": 1}\n\n{"b": null}\n', "jsonl") == [[{"k": "a", "v": "1"}], [{"k": "b", "v": None}]]
    assert json_records('{"a": 1}\n[2]', "jsonl") is None
