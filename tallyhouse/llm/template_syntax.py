"""AST and parser for the chat template language.

Plain text is output verbatim, `{{ expression }}` outputs a value and `{# ... #}` is a comment. Statements:

    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% for name in expression %} ... {% endfor %}
    {% set name = expression %}
    {% generation %} ... {% endgeneration %}      marks the text that a model is trained to produce

Expressions support strings, integers, true, false, none, lists, variables, `a.b`, `a[b]`, `a | filter(...)`,
`%`, `+`, `-`, `~`, comparisons, `in`, `not`, `and`, `or` and `a if test else b`. A dash inside a tag
delimiter, as in `{%-` or `-}}`, strips the whitespace on that side.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Literal:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    """An operator, filter or function call with eagerly evaluated arguments."""

    function: str
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class BoolOp:
    """A short-circuiting `or` (`decisive` is true) or `and` (`decisive` is false).

    Evaluates to `left` if its truth value equals `decisive`, and to `right` otherwise.
    """

    decisive: bool
    left: Expression
    right: Expression


@dataclass(frozen=True)
class Conditional:
    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Output:
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Body
    otherwise: Body


@dataclass(frozen=True)
class For:
    name: str
    items: Expression
    body: Body


@dataclass(frozen=True)
class Set:
    name: str
    value: Expression


@dataclass(frozen=True)
class Generation:
    body: Body


Expression = Literal | Name | Call | BoolOp | Conditional
Statement = Output | If | For | Set | Generation
Body = tuple[Statement, ...]

_TAG_OPEN_PATTERN = re.compile(r"\{([{%#])(-?)")
_TAG_CLOSE_PATTERNS = {"{": r"\}\}", "%": r"%\}", "#": r"#\}"}
_TOKEN_PATTERN = re.compile(
    r"""\s*(?: (?P<value>\d+ | "(?:[^"\\\n]|\\.)*" | '(?:[^'\\\n]|\\.)*')
             | (?P<name>[A-Za-z_]\w*)
             | (?P<sign>[=!<>]= | [-+~%|.,=<>()\[\]]) )""",
    re.VERBOSE | re.ASCII,
)
_CONSTANTS = {"true": True, "false": False, "none": None}
# Ordered from lowest to highest precedence.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-", "~"),
    ("%",),
)
_COMPARISON_LEVEL = 2


class _Token(NamedTuple):
    kind: str
    text: str
    position: int


def parse(source: str) -> Body:
    return _Parser(source).body()


def _tokenize(source: str) -> Iterator[_Token]:
    position = 0
    while open_match := _TAG_OPEN_PATTERN.search(source, position):
        text = source[position : open_match.start()]
        yield _Token("text", text.rstrip() if open_match[2] else text, position)
        tag_type = open_match[1]
        position = open_match.end()
        close_pattern = re.compile(
            rf"\s*(?:-{_TAG_CLOSE_PATTERNS[tag_type]}\s*|{_TAG_CLOSE_PATTERNS[tag_type]})"
        )
        if tag_type == "#":
            if not (close_match := close_pattern.search(source, position)):
                raise TemplateError(
                    f"the comment at character {position} is never closed"
                )
        else:
            yield _Token("sign", "{" + tag_type, position)
            while not (close_match := close_pattern.match(source, position)):
                if not (token := _TOKEN_PATTERN.match(source, position)):
                    raise TemplateError(
                        f"the tag can't be read at character {position}"
                    )
                yield _Token(token.lastgroup, token[token.lastgroup], position)
                position = token.end()
            yield _Token("sign", "}", position)
        position = close_match.end()
    yield _Token("text", source[position:], position)
    yield _Token("end", "the end", len(source))


class _Parser:
    """A recursive descent parser over the token stream."""

    def __init__(self, source: str):
        self._ahead = list(_tokenize(source))[::-1]

    def body(self, *end_keywords: str) -> Body:
        """Parse statements up to a tag keyword in `end_keywords`, or to the end of input if none are given."""
        statements: list[Statement] = []
        while end_keywords or self._ahead[-1].kind != "end":
            if self._ahead[-1].kind == "text":
                statements.append(Output(Literal(self._ahead.pop().text)))
            elif self._accept("{{"):
                statements.append(Output(self._closed_expression()))
            else:
                self._expect("{%")
                if self._is_next(*end_keywords):
                    break
                statements.append(self._statement())
        return tuple(statements)

    def _statement(self) -> Statement:
        keyword = self._expect("if", "for", "set", "generation")
        if keyword == "if":
            return self._branches()
        if keyword == "generation":
            self._expect("}")
            return Generation(self._body_through("endgeneration"))
        name = self._name()
        if keyword == "set":
            self._expect("=")
            return Set(name, self._closed_expression())
        self._expect("in")
        return For(name, self._closed_expression(), self._body_through("endfor"))

    def _branches(self) -> If:
        test = self._closed_expression()
        then = self.body("elif", "else", "endif")
        keyword = self._ahead.pop().text
        if keyword == "elif":
            return If(test, then, (self._branches(),))
        self._expect("}")
        return If(test, then, self._body_through("endif") if keyword == "else" else ())

    def _body_through(self, end_keyword: str) -> Body:
        body = self.body(end_keyword)
        self._expect(end_keyword)
        self._expect("}")
        return body

    def _closed_expression(self, terminator: str = "}") -> Expression:
        value = self._expression()
        self._expect(terminator)
        return value

    def _expression(self) -> Expression:
        value = self._binary()
        if not self._accept("if"):
            return value
        return Conditional(
            self._binary(),
            value,
            self._expression() if self._accept("else") else Literal(None),
        )

    def _binary(self, level: int = 0) -> Expression:
        if level == len(_PRECEDENCE):
            return (
                Call("-", (Literal(0), self._suffixed()))
                if self._accept("-")
                else self._suffixed()
            )
        if level == _COMPARISON_LEVEL and self._accept("not"):
            return Call("not", (self._binary(level),))
        left = self._binary(level + 1)
        while op := self._accept(*_PRECEDENCE[level]):
            if op == "not":
                op = f"not {self._expect('in')}"
            right = self._binary(level + 1)
            left = (
                BoolOp(op == "or", left, right)
                if level < _COMPARISON_LEVEL
                else Call(op, (left, right))
            )
        return left

    def _suffixed(self) -> Expression:
        value = self._atom()
        while op := self._accept(".", "[", "|"):
            if op == "|":
                value = Call(
                    self._name(),
                    (value, *(self._listed(")") if self._accept("(") else ())),
                )
            else:
                value = Call(
                    "[]",
                    (
                        value,
                        (
                            Literal(self._name())
                            if op == "."
                            else self._closed_expression("]")
                        ),
                    ),
                )
        return value

    def _atom(self) -> Expression:
        if self._ahead[-1].kind == "value":
            text = self._ahead.pop().text
            return Literal(int(text) if text.isdigit() else ast.literal_eval(text))
        if self._accept("("):
            return self._closed_expression(")")
        if self._accept("["):
            return Call("[,]", self._listed("]"))
        name = self._name()
        if self._accept("("):
            return Call(name, self._listed(")"))
        return Literal(_CONSTANTS[name]) if name in _CONSTANTS else Name(name)

    def _listed(self, terminator: str) -> tuple[Expression, ...]:
        values = []
        while not self._accept(terminator):
            if values:
                self._expect(",")
            values.append(self._expression())
        return tuple(values)

    def _name(self) -> str:
        if self._ahead[-1].kind != "name":
            raise self._unexpected("a name")
        return self._ahead.pop().text

    def _is_next(self, *texts: str) -> bool:
        return (
            self._ahead[-1].kind in ("name", "sign") and self._ahead[-1].text in texts
        )

    def _accept(self, *texts: str) -> str | None:
        return self._ahead.pop().text if self._is_next(*texts) else None

    def _expect(self, *texts: str) -> str:
        if not self._is_next(*texts):
            raise self._unexpected(" or ".join(texts))
        return self._ahead.pop().text

    def _unexpected(self, expected: str) -> TemplateError:
        token = self._ahead[-1]
        return TemplateError(
            f"expected {expected} at character {token.position}, found {token.text}"
        )
