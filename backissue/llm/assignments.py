"""A lexer for assignments in source code and configuration files.

It is language-agnostic and recognizes the syntax that most languages share::

    name = "text"        name: text           "name": "text"      env["name"] = 'text'
    name := a + "text"   name: str = f"{a}"   NAME=${A}text       --name=text
    #define NAME "text"  ENV NAME text        <name>text</name>   'name' => 'text'

Running time is linear in the length of the input.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_ASSIGNMENT_TARGET_PATTERN = re.compile(
    r"""
      ^[ \t]*+(?:\#define|ENV|ARG)[ \t]++(?P<declared>\w++)[ \t]++
    | <(?P<element>[A-Za-z_][\w.-]*+)>(?=[^<\s]++</)
    | (?<![\w.-])-*+(?P<assigned>[A-Za-z_][\w.-]*+)["']?\[?\]?
      (?:(?::[ \t]*+[A-Za-z_&][\w\[\]]*+|[ \t]++string)(?=[ \t]++=))?
      [ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+
    """,
    re.ASCII | re.MULTILINE | re.VERBOSE,
)
_ASSIGNMENT_MARKERS = ("=", ":", "</", "#define", "ENV", "ARG")

_QUOTED_VALUE_PATTERN = re.compile(
    r"""[rbfu]{0,2}(\"{3}|'{3}|["'`])(?P<body>(?:(?!\1)[^\\\n]|\\.)*+)\1"""
)
_UNQUOTED_VALUE_PATTERN = re.compile(
    r"""(?P<body>(?:\$\{\w++\}|(?!&\w++=)[^\s"'`,;<>(){}\[\]])++)(?![(\[])"""
)
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][\w.]*+(?![^\s+|,;)}\]])", re.ASCII)
_DIGITLESS_IDENTIFIER_PATTERN = re.compile(r"[^\W\d](?:[^\W\d]|[.-])*+[!?]?")
_REFERENCE_PATTERN = re.compile(r"\$?\{(\w++)\}|\$([A-Za-z_]\w*+)", re.ASCII)
_CONCAT_OPERATOR_PATTERN = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.\.?(?=[ \t]*+["'$]))\s*+|[ \t]++(?=["'])"""
)


@dataclass(eq=False)
class Value:
    """A constant, stored as the spans of its ``literals`` and the earlier constants it ``uses``."""

    literals: list[tuple[int, int]] = field(default_factory=list)
    uses: list["Value"] = field(default_factory=list)
    length: int = 0
    characters: set[str] = field(default_factory=set)

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end:
            self.literals.append((start, end))
            self.length += end - start
            self.characters.update(text[start:end])

    def add_constant(self, other: "Value") -> None:
        if other not in self.uses:
            self.uses.append(other)
            self.length += other.length
            self.characters |= other.characters


def extract_assignments(text: str) -> Iterator[tuple[str, Value]]:
    """Yield ``(name, value)`` for each constant assignment, in source order.

    Identifiers and ``${references}`` resolve to their most recent assignment. A name assigned a
    non-constant value, such as the result of a call, is no longer treated as a constant.
    """
    if not any(marker in text for marker in _ASSIGNMENT_MARKERS):
        return
    constants: dict[str, Value] = {}
    position = 0
    while target := _ASSIGNMENT_TARGET_PATTERN.search(text, position):
        name = target[target.lastgroup]
        value, position = _parse_expression(text, target.end(), constants)
        if value.length:
            constants[name] = value
            yield name, value
        else:
            constants.pop(name, None)


def _parse_expression(
    text: str, start: int, constants: dict[str, Value]
) -> tuple[Value, int]:
    """Constant-fold a concatenation; return its value and the position to resume scanning from."""
    value, position = Value(), start
    while True:
        if term := _QUOTED_VALUE_PATTERN.match(text, position):
            _interpolate(value, text, *term.span("body"), constants)
            # Resume inside the string: it may contain assignments, as in a connection string.
            resume_position = term.start("body")
        elif (term := _IDENTIFIER_PATTERN.match(text, position)) and term[
            0
        ] in constants:
            value.add_constant(constants[term[0]])
            resume_position = term.end()
        elif term := _UNQUOTED_VALUE_PATTERN.match(text, position):
            if term[0].endswith(":"):
                # The term ends with the target of the next assignment.
                return value, position + 1 + max(
                    term[0].rfind(sep, 0, -1) for sep in ":="
                )
            # An unquoted identifier without digits is an unknown variable or ordinary prose.
            if not _DIGITLESS_IDENTIFIER_PATTERN.fullmatch(term[0]):
                _interpolate(value, text, *term.span(), constants)
            resume_position = term.end()
        else:
            return value, position
        if not (concat_operator := _CONCAT_OPERATOR_PATTERN.match(text, term.end())):
            return value, resume_position
        position = concat_operator.end()


def _interpolate(
    value: Value, text: str, start: int, end: int, constants: dict[str, Value]
) -> None:
    for reference in _REFERENCE_PATTERN.finditer(text, start, end):
        resolved = constants.get(reference[reference.lastindex])
        # An unresolved $word within a longer string is probably part of a password, not a variable.
        if resolved or reference[1] or reference.span() == (start, end):
            value.add_literal(text, start, reference.start())
            start = reference.end()
        if resolved:
            value.add_constant(resolved)
    value.add_literal(text, start, end)
