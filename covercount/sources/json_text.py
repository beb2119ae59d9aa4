"""Parse JSON object members without size or depth limits and without reformatting values."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
_TOKEN = re.compile(rf"(?P<string>{_STRING})|(?P<scalar>{_SCALAR})|[^ \t\n\r]")
_VALUE = {"string", "scalar", "{", "["}


def parse_object_members(
    text: str, names: Collection[str]
) -> dict[str, str | None] | None:
    """Return the named top-level members, or None unless ``text`` is exactly one valid object.

    Strings are unescaped, null becomes None and any other value is returned as its concatenated
    tokens. For duplicate keys, the last value is used.
    """
    members: dict[str, list[str]] = {}
    value_tokens = []
    bracket_stack = []
    expected_types = {"{"}
    for match in _TOKEN.finditer(text):
        token = match[0]
        token_type = match.lastgroup or match[0]
        depth = len(bracket_stack)
        token_type = (
            "name"
            if token_type == "string" and "name" in expected_types
            else token_type
        )
        if token_type not in expected_types:
            return None
        if depth > 1 or token_type in _VALUE:
            value_tokens.append(token)
        elif token_type == "name":
            value_tokens = members[json.loads(token)] = []
        expected_types = _advance_parser(token_type, bracket_stack)
    if expected_types:
        return None
    return {name: _as_text("".join(members[name])) for name in names if name in members}


def _advance_parser(token_type: str, bracket_stack: list[str]) -> set[str]:
    """Update the stack of pending closing brackets and return the token types allowed next."""
    if token_type in ("{", "["):
        bracket_stack.append("}" if token_type == "{" else "]")
    elif token_type in ("}", "]"):
        bracket_stack.pop()
    if not bracket_stack:
        return set()
    item_types = {"name"} if bracket_stack[-1] == "}" else _VALUE
    transitions = {
        "name": {":"},
        ":": _VALUE,
        ",": item_types,
        "{": {*item_types, "}"},
        "[": {*item_types, "]"},
    }
    return transitions.get(token_type, {",", bracket_stack[-1]})


def _as_text(value: str) -> str | None:
    if value.startswith('"'):
        # An unpaired surrogate becomes "?", as it does in Spark.
        return json.loads(value).encode(errors="replace").decode()
    return None if value == "null" else value
