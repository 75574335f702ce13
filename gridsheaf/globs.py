"""Utilities for Hadoop- and shell-style glob patterns.

``*`` matches any characters except ``/``, ``?`` matches one such character, ``[ab]`` and ``[a-z]``
are character classes (negated as ``[!ab]``), ``{ab,cd}`` matches one of the alternatives, and a
backslash escapes the next character. In addition, ``**`` matches recursively across directories.
"""

import re
from collections.abc import Callable
from itertools import takewhile

_SPECIAL = re.compile(r"[*?\[\]{}\\]")
_TOKEN = re.compile(r"\*\*/?|\\.|\[[!^]?(?:\\.|[^\]])+\]|.", re.DOTALL)
_WILDCARDS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


def escape(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return _SPECIAL.sub(lambda match: "\\" + match.group(), path)


def has_wildcards(pattern: str) -> bool:
    """Check whether a pattern contains unescaped glob metacharacters."""
    return _SPECIAL.search(re.sub(r"\\.", "", pattern)) is not None


def split_base(pattern: str) -> tuple[str, str]:
    """Split a pattern into the unescaped base directory before its first wildcard and the rest."""
    tokens = _TOKEN.findall(pattern)
    literal_prefix = list(takewhile(lambda token: not has_wildcards(token), tokens))
    base_end = max(
        (i + 1 for i, token in enumerate(literal_prefix) if token == "/"), default=0
    )
    return unescape("".join(tokens[:base_end])), "".join(tokens[base_end:])


def unescape(pattern: str) -> str:
    """Convert a pattern without wildcards to a literal path by removing escapes."""
    return re.sub(r"\\(.)", r"\1", pattern, flags=re.DOTALL)


def folder_patterns(pattern: str) -> list[str]:
    """Return patterns for all ancestor directories of the matching paths."""
    ancestor_patterns, group_stack = [], [[""]]
    for token in _TOKEN.findall(pattern):
        prefix = "".join(alternatives[-1] for alternatives in group_stack)
        if token == "/" or token.startswith("**"):
            ancestor_patterns.append(prefix + token.rstrip("/"))
        if token == "{":
            group_stack.append([""])
        elif token == "," and len(group_stack) > 1:
            group_stack[-1].append("")
        else:
            closes_group = token == "}" and len(group_stack) > 1
            fragment = (
                "{" + ",".join(group_stack.pop()) + "}" if closes_group else token
            )
            group_stack[-1][-1] += fragment
    return ancestor_patterns


def compile_matcher(*patterns: str) -> Callable[[str], bool]:
    """Build a predicate that checks whether a path fully matches any of the patterns."""
    regexes = [
        re.compile(to_regex(pattern).removesuffix(r"\z")) for pattern in patterns
    ]
    return lambda path: any(regex.fullmatch(path) for regex in regexes)


def to_regex(pattern: str) -> str:
    """Translate a glob pattern into an anchored Java regular expression."""
    parts, brace_depth = [], 0
    for token in _TOKEN.findall(pattern):
        if token in _WILDCARDS:
            parts.append(_WILDCARDS[token])
        elif token == "{":
            brace_depth += 1
            parts.append("(?:")
        elif token == "," and brace_depth:
            parts.append("|")
        elif token == "}" and brace_depth:
            brace_depth -= 1
            parts.append(")")
        elif token == "[":
            raise ValueError(f"unclosed bracket in pattern {pattern!r}")
        elif token.startswith("["):
            parts.append(_translate_character_class(token[1:-1]))
        else:
            parts.append(re.escape(token[-1]))
    if brace_depth:
        raise ValueError(f"unclosed brace in pattern {pattern!r}")
    return rf"(?s)\A{''.join(parts)}\z"


def _translate_character_class(char_class: str) -> str:
    negated = len(char_class) > 1 and char_class[0] in "!^"
    members = re.findall(r"\\.|.", char_class[negated:], re.DOTALL)
    body = "".join(
        member if member == "-" else re.escape(member[-1]) for member in members
    )
    return f"(?!/)[{'^' if negated else ''}{body}]"
