"""Translate rule patterns from Python regex syntax to the Java syntax that Spark uses.

Patterns are analysed with the internal parser of Python's ``re`` package, so they are interpreted exactly as in Python.
"""

from __future__ import annotations

import re
from re import _constants as opcodes
from re import _parser as parser

# Case-insensitive matching, Unicode-aware case folding and character classes, and LF as the only line terminator.
_JAVA_FLAGS = "(?iUd)"
# Java also tries empty matches inside a surrogate pair (such as an emoji), where a split would corrupt the character.
_CODE_POINT_BOUNDARY = r"(?![\x{DC00}-\x{DFFF}])"

_ESCAPE = r"\\(?:N\{[^}]*\}|U[0-9a-fA-F]{8}|0[0-7]{0,2}|[1-3][0-7]{2}|.)"
_TOKEN = re.compile(
    rf"(?P<escape>{_ESCAPE})"
    r"|\[(?P<negation>\^?+)(?P<members>\]?+(?:\\.|[^\]\\])*)\]"
    r"|(?P<named_group>\(\?P<\w+>)"
    r"|\(\?P=(?P<backlink>\w+)\)"
    r"|(?P<comment>\(\?#[^)]*\))"
    r"|\{(?P<bounds>\d*,\d*|\d+)\}"
    r"|(?P<brace>\{)",
    re.DOTALL,
)
_CLASS_TOKEN = re.compile(rf"{_ESCAPE}|[\[\]&# ]", re.DOTALL)
_REPEATS = (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT, opcodes.POSSESSIVE_REPEAT)

# Keywords of this length are selective enough that having fewer of them matters more than having longer ones.
_SELECTIVE_KEYWORD_LENGTH = 4


def java_regex(pattern: str) -> str:
    """Translate a pattern to a case-insensitive Java regex. Raises ``re.error`` if the pattern is invalid."""
    group_numbers = re.compile(pattern).groupindex

    def translate_token(token: re.Match[str]) -> str:
        match token.lastgroup:
            case "escape":
                return _java_escape(token[0])
            case "members":
                return f"[{token['negation']}{_CLASS_TOKEN.sub(_java_class_member, token['members'])}]"
            case "named_group":
                return "("
            case "backlink":
                return rf"(?:\{group_numbers[token['backlink']]})"
            case "bounds":
                return token[0].replace("{,", "{0,")
            case "brace":
                return r"\{"
            case _:
                return ""

    regex = _JAVA_FLAGS + _TOKEN.sub(translate_token, pattern)
    can_match_empty = parser.parse(pattern).getwidth()[0] == 0
    return f"{_CODE_POINT_BOUNDARY}(?:{regex})" if can_match_empty else regex


def _java_escape(escape: str) -> str:
    if escape[1] == "U":
        return rf"\x{{{escape[2:]}}}"
    if escape[1] == "0" or (escape[1:].isdigit() and len(escape) == 4):
        return rf"\x{{{int(escape[1:], 8):x}}}"
    return {r"\Z": r"\z", r"\v": r"\x0b"}.get(escape, escape)


def _java_class_member(token: re.Match[str]) -> str:
    if len(token[0]) == 1:
        return "\\" + token[0]
    return r"\x08" if token[0] == r"\b" else _java_escape(token[0])


def required_keywords(pattern: str) -> list[list[str]]:
    r"""Return lists of lowercase keywords such that every match contains a keyword from each list.

    ``(?:low|sad)\W+mood`` gives ``[['mood'], ['low', 'sad']]``. The lists are sorted by prefilter
    cost, cheapest first. Keywords are printable ASCII without spaces; the result is empty if the
    pattern has no required keywords.
    """
    return [sorted(choices) for choices in _keywords(parser.parse(pattern))]


def _keywords(subpattern: parser.SubPattern) -> list[set[str]]:
    literals = "".join(
        chr(value) if op is opcodes.LITERAL and 32 < value < 127 else " "
        for op, value in subpattern
    )
    required = [{word} for word in literals.lower().split()]
    for op, value in subpattern:
        if op is opcodes.SUBPATTERN or (op in _REPEATS and value[0] > 0):
            required += _keywords(value[-1])
        elif op is opcodes.BRANCH:
            branches = [_keywords(branch) for branch in value[1]]
            if all(branches):
                required.append(set().union(*(branch[0] for branch in branches)))
    return sorted(required, key=_screening_cost)


def _screening_cost(choices: set[str]) -> tuple[int, int, int]:
    min_length = min(map(len, choices))
    return -min(min_length, _SELECTIVE_KEYWORD_LENGTH), len(choices), -min_length
