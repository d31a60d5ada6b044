"""User regexes written in Python syntax, run on the JVM.

Rules are written with Python's ``re`` syntax. Java's engine differs in a few
places that matter here: named groups are ``(?<name>...)`` and may only hold
letters and digits, ``\\w``, ``\\d`` and ``\\s`` are ASCII-only unless
``UNICODE_CHARACTER_CLASS`` is set (and even then ``\\s`` lacks U+001C to
U+001F, which Python counts as white space), and ``.`` also stops at ``\\r``
and U+2028 unless ``UNIX_LINES`` is set. Java also nests and intersects classes
and refuses braces that are no repeat count. ``to_java_regex`` rewrites a pattern
so that it means on the JVM what it means in Python.
"""

from __future__ import annotations

import re

_NAMED_GROUP = re.compile(r"\(\?P<([A-Za-z_][A-Za-z0-9_]*)>")
_REPEAT = re.compile(r"\{(\d+(?=[,}])|(?=,))(,?\d*)\}")
_NAMED_REF = re.compile(r"\(\?P=([A-Za-z_][A-Za-z0-9_]*)\)")

# Inline flags that make Java's classes and dot behave like Python's on text.
JAVA_PY_FLAGS = "(?U)(?d)"


# Escapes that Java lacks or reads otherwise.
_ESCAPES = {"s": "[\\s\\x1C-\\x1F]", "S": "[\\S&&[^\\x1C-\\x1F]]", "Z": "\\z", "v": "\\x0B"}
_CODE = re.compile(r"\\(?:U([0-9A-Fa-f]{8})|0([0-7]{0,2}))")
_COMMENT = re.compile(r"\(\?#[^)]*\)")
_NO_MATCH_IN_JAVA = re.compile(r"\(\?(?:\(|[a-zA-Z]*[aL][a-zA-Z]*[-:)])")


class UnsupportedPattern(ValueError):
    """A valid Python pattern that the JVM has no equal for."""


def python_regex_error(pattern: str) -> str | None:
    """Why ``pattern`` cannot be used: Python's ``re`` refuses it, or the JVM cannot run it. None if it can."""
    try:
        re.compile(pattern)
        to_java_regex(pattern)
    except (re.error, UnsupportedPattern) as exc:
        return str(exc)
    return None


def _java_syntax(pattern: str) -> str:
    """Give characters the meaning they have in Python.

    ``\\s`` and ``\\S`` cover Python's white space. In a class, ``[`` and ``&&`` are
    plain characters; outside one, so is a brace that is no repeat count. Groups
    that depend on another and ASCII-only matching have no equal and are refused.
    """
    out, i, in_class = [], 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if code := _CODE.match(pattern, i):
                out.append(f"\\x{{{int(code[1], 16) if code[1] else int(code[2] or '0', 8):x}}}")
                i = code.end()
                continue
            if in_class and nxt in "sb":
                out.append("\\s\\x1C-\\x1F" if nxt == "s" else "\\x08")
            else:
                out.append(_ESCAPES.get(nxt, ch + nxt))
            i += 2
            continue
        if ch == "(" and not in_class:
            if comment := _COMMENT.match(pattern, i):
                i = comment.end()
                continue
            if _NO_MATCH_IN_JAVA.match(pattern, i):
                raise UnsupportedPattern(f"unsupported group at position {i}")
        if ch == "[" and not in_class:
            in_class = True
            out.append(ch)
            i += 1
            if i < len(pattern) and pattern[i] == "^":
                out.append("^")
                i += 1
            if i < len(pattern) and pattern[i] == "]":
                out.append("\\]")
                i += 1
            continue
        if ch == "]" and in_class:
            in_class = False
        elif in_class and ch in "[&":
            ch = "\\" + ch
        elif not in_class and ch == "{":
            if count := _REPEAT.match(pattern, i):
                out.append("{" + (count[1] or "0") + count[2] + "}")
                i = count.end()
                continue
            ch = "\\{"
        out.append(ch)
        i += 1
    return "".join(out)


def to_java_regex(pattern: str) -> str:
    """Rewrite a Python regex for Java's ``java.util.regex``."""
    names: dict[str, str] = {}

    def group(m: re.Match) -> str:
        java = names.setdefault(m.group(1), f"g{len(names) + 1}x")
        return f"(?<{java}>"

    def ref(m: re.Match) -> str:
        java = names.get(m.group(1), m.group(1))
        return f"\\k<{java}>"

    out = _NAMED_GROUP.sub(group, pattern)
    out = _NAMED_REF.sub(ref, out)
    return JAVA_PY_FLAGS + _java_syntax(out)
