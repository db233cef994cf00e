"""Extract assignments from source code and configuration embedded anywhere in a text."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
# Each alternative captures the assignment target and ends where the value starts. The exception is
# a URL password, which has no name, so the value itself is captured.
_TARGET_PATTERN = re.compile(
    rf"""
      \b(?:name|key) ["']? [:=] [ ]*+ ["']? ({_NAME_PATTERN}) ["']? ,? \s++ ["']? value ["']? [:=] [ ]*+
    | \( [ ]*+ ["'] ({_NAME_PATTERN}) ["'] [ ]*+ , [ ]*+ (?=["'$])
    | (?<=:) // [^\s:/@]*+ : (?P<url_password> [^\s/@"']++ ) @
    | (?<!\S) (?: \#define | ENV | setenv ) [ \t]++ ({_NAME_PATTERN}) [ \t]++ (?![:=])
    | \b set_? (\w++) \( [ ]*+
    | < ({_NAME_PATTERN}) > (?=[^\s<>]++</)
    | (?<![\w-]) -- ({_NAME_PATTERN}) (?: = | [ ]++ (?!-) )
    | (?<![\w.-]) [.-]*+ ({_NAME_PATTERN}) ["']? \]? [ \t]*+
      (?: :? [ ]*+ &? (?:str|[Ss]tring|bytes) [ ]*+ (?==) )?
      (?: := | => | [+?]= | =(?!=) | : ) [ \t]*+ (?: \(? \s*+ (?=["']) )?
    """,
    re.VERBOSE,
)
_STRING_PATTERN = re.compile(
    r"""[bfru@$]{0,2} (?: "{3} ([\s\S]*?) "{3} | '{3} ([\s\S]*?) '{3}
    | " ((?:[^"\\\n]++|\\.)*+) " | ' ((?:[^'\\\n]++|\\.)*+) ' | ` ([^`\n]*+) ` )""",
    re.VERBOSE,
)
_REFERENCE_PATTERN = re.compile(r"[$*]?([A-Za-z_][\w.]*+)(?=[\s,;)}\]+]|$)")
_INTERPOLATION_PATTERN = re.compile(r"[$#]?\{([\w.]++)\}|[$%]\(([\w.]++)\)s?|\$(\w++)")
_UNQUOTED_VALUE_PATTERN = re.compile(
    r"""(?: (?:Bearer|Basic) [ ] )?
    ( (?: \$\{[\w.]++\} | [$%]\([\w.]++\) | [^\s"'`,;&<>(){}\[\]=] )++ =*+ )""",
    re.VERBOSE,
)
_BLOCK_SCALAR_PATTERN = re.compile(
    r"[|>][+-]?[ \t\r]*+\n( ++)(\S[^\r\n]*+(?:\r?\n\1[^\r\n]++)*+)"
)
_ANCHOR_PATTERN = re.compile(r"(?:&(\w++)[ \t]++)?")
_CONCATENATION_PATTERN = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.(?=[ "'$]))\s*+|[ \t]++(?=["'])"""
)


@dataclass
class Assignment:
    """A target name, the spans of its literals, and the indices of assignments it references."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    is_quoted: bool = False


class _Lexer:
    def __init__(self, text: str):
        self._text = text
        self._latest: dict[str, int] = {}
        self._ahead: dict[str, int] = {}
        self._bare_end = 0

    def assignments(self) -> Iterator[Assignment]:
        targets = list(self._targets())
        for index, (_, names, _) in enumerate(targets):
            for name in names:
                self._ahead.setdefault(name, index)

        for index, (target, names, value_start) in enumerate(targets):
            for name in names:
                self._ahead.pop(name, None)
            assignment = Assignment(names[0])
            if target["url_password"]:
                self._add_literal(assignment, *target.span("url_password"))
            elif not self._read_terms(assignment, value_start):
                self._read_bare_value(assignment, value_start)
            if "+=" in target[0] and assignment.name in self._latest:
                assignment.sources.append(self._latest[assignment.name])
            self._latest |= dict.fromkeys(names, index)
            yield assignment

    def _targets(self) -> Iterator[tuple[re.Match, list[str], int]]:
        """Yield each target match, its name and aliases, and the start offset of its value."""
        for target in _TARGET_PATTERN.finditer(self._text):
            anchor = _ANCHOR_PATTERN.match(self._text, target.end())
            name = target.lastgroup or target[target.lastindex]
            yield target, [
                *filter(None, (name, _attribute(name), anchor[1]))
            ], anchor.end()

    def _source(self, name: str) -> int | None:
        for bindings in (self._latest, self._ahead):
            if (
                source := bindings.get(name, bindings.get(_attribute(name)))
            ) is not None:
                return source
        return None

    def _read_terms(self, assignment: Assignment, position: int) -> bool:
        """Parse concatenated strings and known variables, and return whether any were found."""
        while True:
            if term := _STRING_PATTERN.match(self._text, position):
                assignment.is_quoted = True
                self._add_literal(assignment, *term.span(term.lastindex))
            else:
                term = _REFERENCE_PATTERN.match(self._text, position)
                if not term or (source := self._source(term[1])) is None:
                    break
                assignment.sources.append(source)
            if not (concat_op := _CONCATENATION_PATTERN.match(self._text, term.end())):
                break
            position = concat_op.end()
        return assignment.is_quoted or bool(assignment.sources)

    def _read_bare_value(self, assignment: Assignment, position: int) -> None:
        if position < self._bare_end:
            return
        text = self._text
        if match := _BLOCK_SCALAR_PATTERN.match(
            text, position
        ) or _UNQUOTED_VALUE_PATTERN.match(text, position):
            self._bare_end = match.end()
            if not text.startswith(("(", "["), match.end()):
                self._add_literal(assignment, *match.span(match.lastindex))

    def _add_literal(self, assignment: Assignment, start: int, end: int) -> None:
        """Record a literal, splitting out known interpolated variables as sources."""
        for match in _INTERPOLATION_PATTERN.finditer(self._text, start, end):
            if (source := self._source(match[match.lastindex])) is not None:
                assignment.sources.append(source)
                if start < match.start():
                    assignment.literals.append((start, match.start()))
                start = match.end()
        if start < end:
            assignment.literals.append((start, end))


def _attribute(name: str) -> str:
    return name.rpartition(".")[2]


def lex(text: str) -> list[Assignment]:
    """Return the assignments in source order.

    A name resolves to its most recent assignment, or to the next one if there is none. Such forward
    references occur in makefiles, property files and functions defined above their constants.

    Supports `=`, `:=`, `+=`, `=>` and `:` as used in most languages, JSON, YAML, TOML, INI and
    shell files; YAML anchors and block scalars; name/value pairs; XML elements; setters and
    calls with a name and a value; command-line options; `#define` and `ENV` lines; HTTP
    authorisation headers; and passwords in URLs.
    """
    return list(_Lexer(text).assignments())
