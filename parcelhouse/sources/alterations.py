"""What the CRM's ``ALTER TABLE`` statements do to columns."""

from __future__ import annotations

import re
from dataclasses import dataclass

from parcelhouse.functions.text import DECIMAL, INTEGER

ADD, DROP, CHANGE = "add", "drop", "change"

# The source database's number types. Any other type, times included, is mirrored as text.
SOURCE_TYPES = {
    **dict.fromkeys(("tinyint", "smallint", "mediumint", "int", "integer"), "int"),
    "bigint": "bigint",
    **dict.fromkeys(("float", "double", "decimal", "numeric"), "double"),
}

# What follows ADD, DROP or RENAME where no column is meant, and how the clauses begin that set table options.
_NOT_COLUMNS = "index key primary unique foreign constraint check fulltext spatial partition to as".split()
_OPTIONS = "algorithm alter auto_increment character comment convert default engine lock".split()

# A comment, or else (group 1) a quoted text or name, a number, a word or one other character.
_TOKEN = re.compile(
    r"""/\*.*?\*/|(?:--\s|\#)[^\n]*"""
    r"""|('(?:[^'\\]|''|\\.)*+'|"(?:[^"\\]|""|\\.)*+"|`(?:[^`]|``)*+`|[+-]?\d+(?:\.\d+)?\b|[\w$]+|[^\s;])""",
    re.DOTALL,
)


class UnusableStatement(ValueError):
    """A statement that a mirror cannot follow. Its message is the reason under which it is quarantined."""


@dataclass(frozen=True)
class Alteration:
    """One column added, dropped, or changed in name or type. Without a ``data_type`` the type stays."""

    action: str
    column: str
    new_name: str
    data_type: str | None = None
    default: str | None = None


def alterations_in(statement: str) -> list[Alteration]:
    """The alterations of a statement from left to right; none for one about indexes or table options."""
    tokens = [token for token in _TOKEN.findall(statement) if token]
    opening = [token.lower() for token in tokens[:3]]
    if opening[:2] != ["alter", "table"]:
        if opening[:1] in (["create"], ["drop"]) and "index" in opening:
            return []
        raise UnusableStatement("unknown_statement")
    if {"'", '"', "`"} & set(tokens) or tokens.count("(") != tokens.count(")"):
        raise UnusableStatement("unreadable_clause")
    clauses = _split(tokens[5:] if tokens[3:4] == ["."] else tokens[3:])
    return [alteration for clause in clauses for alteration in _alterations_of(clause)]


def _split(tokens: list[str]) -> list[list[str]]:
    """Part tokens at the commas outside parentheses."""
    parts, depth = [[]], 0
    for token in tokens:
        depth += (token == "(") - (token == ")")
        if token == "," and depth == 0:
            parts.append([])
        else:
            parts[-1].append(token)
    return parts


def _alterations_of(clause: list[str]) -> list[Alteration]:
    verb, second = [token.lower() for token in [*clause, "", ""][:2]]
    if verb in _OPTIONS or (verb in (ADD, DROP, "rename") and second in _NOT_COLUMNS):
        return []
    match verb, clause[2 if second == "column" else 1 :]:
        case "add", ["(", *listed, ")"]:
            return [_added(definition) for definition in _split(listed)]
        case "add", definition:
            return [_added(definition)]
        case "drop", [name]:
            return [Alteration(DROP, _unquoted(name), _unquoted(name))]
        case "modify", [name, kind, *_]:
            return [
                Alteration(CHANGE, _unquoted(name), _unquoted(name), _type_of(kind))
            ]
        case "change", [name, new_name, kind, *_]:
            return [
                Alteration(CHANGE, _unquoted(name), _unquoted(new_name), _type_of(kind))
            ]
        case "rename", [name, to, new_name] if to.lower() == "to":
            return [Alteration(CHANGE, _unquoted(name), _unquoted(new_name))]
    raise UnusableStatement("unreadable_clause")


def _added(definition: list[str]) -> Alteration:
    if len(definition) < 2 or definition[0].lower() == "if":
        raise UnusableStatement("unreadable_clause")
    name = _unquoted(definition[0])
    data_type = _type_of(definition[1])
    words = [*map(str.lower, definition[:-1])]
    literal = definition[words.index("default") + 1] if "default" in words else "null"
    if literal.lower() == "null":
        return Alteration(ADD, name, name, data_type)
    if not (literal[0] in "'\"" or _fits(literal, "double")) or not _fits(
        _unquoted(literal), data_type
    ):
        raise UnusableStatement("unusable_default")
    return Alteration(ADD, name, name, data_type, _unquoted(literal))


def _type_of(source_type: str) -> str:
    return SOURCE_TYPES.get(source_type.lower(), "string")


def _fits(text: str, data_type: str) -> bool:
    if data_type == "string":
        return True
    if not re.fullmatch(
        (DECIMAL if data_type == "double" else INTEGER).removesuffix(r"\z"), text
    ):
        return False
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type)
    return limit is None or -limit <= int(text) < limit


def _unquoted(token: str) -> str:
    quote = token[0]
    if quote not in "'\"`":
        return token
    if quote == "`":
        return token[1:-1].replace("``", "`")
    controls = {"n": "\n", "r": "\r", "t": "\t", "0": "\0"}
    return re.sub(
        rf"(?s)[\\{quote}](.)",
        lambda found: controls.get(found[1], found[1]),
        token[1:-1],
    )
