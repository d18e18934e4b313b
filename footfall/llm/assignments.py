"""A single-pass lexer that extracts assignments of literals to names from text.

It supports syntax common to source code and configuration files: `a = "x"`, `a: x`, `"a": "x"`,
`a := x`, `a => x`, `a: str = "x"`, `env["a"] = x`, `--a=x`, `#define A "x"`, `ENV A x`, `<a>x</a>`
and the indented block after `a: |`. A value may concatenate strings and previously assigned names,
optionally in parentheses, or interpolate those names as `$A`, `${A}` or `{A}`.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# The target name and assignment syntax. The `lead` group matches only at the start of a line.
_ASSIGNMENT_LHS = re.compile(
    r"""
      (?:\#define|ENV)[ \t]++(?P<declared>\w++)[ \t]++(?!=)
    | <(?P<element>[A-Za-z_][\w.-]*+)>
    | (?P<lead>^[ \t]*+(?:(?:-|export)[ \t]++)?)?
      (?<![\w.-])(?P<name>[\w.-]++)[\]"' \t]*+
      (?::[ \t]*+(?i:str|string|bytes)[ \t]*+(?==))?
      (?P<operator>:=|=>|[:=](?![:=]|//))
    """,
    re.VERBOSE | re.MULTILINE,
)
_ASSIGNMENT_MARKERS = ("=", ":", "<", "#define", "ENV")
# A separator ends an unquoted value only before whitespace, another delimiter or a key-value pair.
_TERM = re.compile(
    r"""[ \t]*+(?:
        [bfru]{0,2}(?:
            \"\"\"(.*?)\"\"\" | '''(.*?)'''
            | "((?:[^"\\\n]|\\.)*+)" | '((?:[^'\\\n]|\\.)*+)' | `([^`\n]*)`
        )
        | (?P<bare>(?:
            \$\{\w+\} | [^\s"'`;,&?<>(){}\[\]] | [;,&?](?![\w.-]*+[=:]|[\s"'`;,&]|\Z)
        )++)
    )""",
    re.VERBOSE | re.DOTALL,
)
# The value on a config line. Excludes values that start or end like a function call or a list.
_CONFIG_VALUE = re.compile(
    r"""[ \t]*+(?![(\[{])(?P<setting>[^\s"'`]++)(?<![,;(){\[\]])(?=[ \t\r]*+(?:$|\#))""",
    re.MULTILINE,
)
_BLOCK_SCALAR = re.compile(
    r"[ \t]*+[|>][+-]?[ \t\r]*+\n(?P<indent>[ \t]++)(.++(?:\n++(?P=indent).++)*+)"
)
_OPEN_PAREN = re.compile(r"""[ \t]*+\(\s*+(?=[bfru]{0,2}["'])""")
_CONCAT_OPERATOR = re.compile(r"[ \t]*+(?:\+|\|\||\.\.?(?=[ \t$]))")
_CONCAT_IN_BRACKETS = re.compile(r"""\s*+(?:\+\s*+|(?=[bfru]{0,2}["']))""")
_INTERPOLATION = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
_PLAIN_NAME = re.compile(r"[^\W\d]+(?:[.-][^\W\d]+)*[.!:]*")


@dataclass(eq=False)
class Assignment:
    name: str
    # The spans of the literals in the value, and the earlier assignments that it references.
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in `text` in order. A name resolves to its latest assignment.

    Quoted strings are scanned for nested assignments, as in a connection string. An unquoted value
    may itself be an assignment, as in `note: a=x`, but is not scanned any further.
    """
    assignments: list[Assignment] = []
    latest_by_name: dict[str, Assignment] = {}
    unquoted_start = unquoted_end = 0
    for lhs in (
        _ASSIGNMENT_LHS.finditer(text)
        if any(marker in text for marker in _ASSIGNMENT_MARKERS)
        else ()
    ):
        if lhs.end() <= unquoted_end and lhs.start() != unquoted_start:
            continue
        assignment = Assignment(
            lhs["declared"] or lhs["element"] or lhs["name"].lstrip("-")
        )
        for term in _iter_terms(lhs):
            _add_term(assignment, term, latest_by_name)
            if term.lastgroup and term.end() > unquoted_end:
                unquoted_start, unquoted_end = term.span(term.lastgroup)
        assignments.append(assignment)
        latest_by_name[assignment.name] = assignment
    return assignments


def _iter_terms(lhs: re.Match) -> Iterator[re.Match]:
    """Yield the terms of the value after `lhs`. The last group of each match holds its content."""
    text, start = lhs.string, lhs.end()
    if lhs["lead"] is not None:
        block = lhs["operator"] == ":" and _BLOCK_SCALAR.match(text, start)
        if block and len(block["indent"]) > len(lhs["lead"]):
            yield block
            return
        is_env_var = lhs["name"].isupper() and lhs.end("name") + 1 == start
        if (is_env_var or lhs["operator"] == ":") and (
            config_value := _CONFIG_VALUE.match(text, start)
        ):
            yield config_value
            return
    open_paren = _OPEN_PAREN.match(text, start)
    concat_pattern, start = (
        (_CONCAT_IN_BRACKETS, open_paren.end())
        if open_paren
        else (_CONCAT_OPERATOR, start)
    )
    while term := _TERM.match(text, start):
        yield term
        if not (concat_match := concat_pattern.match(text, term.end())):
            return
        start = concat_match.end()


def _add_term(
    assignment: Assignment, term: re.Match, latest_by_name: dict[str, Assignment]
) -> None:
    """Add the literal and name references in `term` to `assignment`.

    An unquoted word is a reference if it was assigned earlier. In code, it is also a reference if
    it matches `_PLAIN_NAME` or is called or indexed.
    """
    content = term[term.lastindex]
    is_reference = term.lastgroup and content in latest_by_name
    if term.lastgroup == "bare":
        is_reference |= term.string.startswith(("(", "["), term.end())
        is_reference |= bool(_PLAIN_NAME.fullmatch(content))
    if is_reference:
        names, has_literal = [content], False
    else:
        names = [
            braced or unbraced for braced, unbraced in _INTERPOLATION.findall(content)
        ]
        has_literal = bool(_INTERPOLATION.sub("", content))
    assignment.sources += [
        latest_by_name[name] for name in names if name in latest_by_name
    ]
    if has_literal:
        assignment.literals.append(term.span(term.lastindex))
