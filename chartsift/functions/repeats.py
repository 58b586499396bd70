"""Prevent stack overflows caused by repeated regex groups.

Java's regex engine recurses once for every repetition of a group that has alternatives or a variable length.
A few thousand repetitions raise a ``StackOverflowError`` that crashes the executor.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

MAX_NESTED_REPEATS = 500

_CLASS = r"\[(?:\\.|[^\]\\])*+\]"
_ONE_CHARACTER = (
    rf"(?:\\(?:[xN]\{{[^}}]*\}}|x..|u....|[^1-9AbBz])|{_CLASS}|[^\\\[()|*+?{{^$])"
)
_TOKEN = re.compile(
    rf"(?P<opening>\((?:\?:)?)(?P<choices>{_ONE_CHARACTER}(?:\|{_ONE_CHARACTER})*)\)"
    r"|(?P<open>\((?:\?(?:<?[=!]|>|[a-zA-Z-]*:?))?)"
    r"|(?P<repeat>(?:[*+?]|\{[0-9,]+\})[?+]?)"
    rf"|{_ONE_CHARACTER}|\\.|.",
    re.DOTALL,
)
_VERBOSE_TOKEN = re.compile(
    rf"({_CLASS}|\\N\{{[^}}]*\}}|\\.)|\s|#[^\n]*", re.DOTALL | re.ASCII
)


@dataclass
class _Group:
    # Whether the group can match in more than one way, and the recursion depth of the repeats inside it.
    varies: bool = False
    depth: float = 1


def make_stack_safe(regex: str) -> str | None:
    r"""Return an equivalent Java regex that is stack-safe on any text, or None if there is none.

    Single-character alternations become a character class, so ``(?:\w|\s)+`` becomes ``[\w\s]+``. A trailing
    quantifier, which never needs to backtrack, becomes possessive.
    """
    if _has_flag(regex, "x"):
        regex = _VERBOSE_TOKEN.sub(r"\1", regex)
    has_backreferences = re.search(r"\\[1-9]", regex)
    dot_class = r"\s\S" if _has_flag(regex, "s") else r"[^\n]"
    has_scoped_flags = re.search(r"\(\?[a-z-]*[sx][a-z-]*:", regex)

    parts, stack, closed_group = [], [_Group()], None
    for token in _TOKEN.finditer(regex):
        text = token[0]
        prev_group = closed_group
        closed_group = None
        if token["choices"] and has_scoped_flags:
            closed_group = _Group(varies=True)
        elif token["choices"]:
            members = (
                _class_member(char, dot_class)
                for char in re.findall(rf"({_ONE_CHARACTER})\|?", token["choices"])
            )
            text = f"[{''.join(members)}]"
            text = (
                f"({text})" if has_backreferences and token["opening"] == "(" else text
            )
        elif token["open"]:
            stack.append(_Group())
        elif text == ")" and len(stack) > 1:
            closed_group = stack.pop()
        elif token["repeat"] and prev_group and prev_group.varies:
            if text in ("*", "+") and not regex[token.end() :].strip(")"):
                text += "+"
            closed_group = _Group(True, prev_group.depth * _max_repeat_depth(text))
        stack[-1].varies |= text == "|" or bool(
            token["repeat"] and not re.fullmatch(r"\{\d+\}.?", text)
        )
        if closed_group:
            stack[-1] = _Group(
                stack[-1].varies or closed_group.varies,
                max(stack[-1].depth, closed_group.depth),
            )
        parts.append(text)
    return "".join(parts) if stack[-1].depth <= MAX_NESTED_REPEATS else None


def _has_flag(regex: str, flag: str) -> bool:
    return bool(re.search(rf"\(\?[a-z]*{flag}[a-z]*\)", regex))


def _class_member(character: str, dot_class: str) -> str:
    if character == ".":
        return dot_class
    return character if len(character) > 1 else rf"\x{{{ord(character):x}}}"


def _max_repeat_depth(quantifier: str) -> float:
    """Return the maximum number of repetitions on the stack at once. A possessive quantifier discards earlier ones."""
    if quantifier[0] == "?" or quantifier[1:].endswith("+"):
        return 1
    upper_bound = re.search(r"(\d+)\}", quantifier)
    return max(1, int(upper_bound[1])) if upper_bound else math.inf
