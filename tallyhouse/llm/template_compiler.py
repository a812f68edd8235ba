"""Compile a chat template by folding its constants and converting each AST node to a Python closure.

Templates are sandboxed by construction. They can index plain data and call the functions in `_FUNCTIONS`,
but they can't access object attributes, and no source text is ever evaluated.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from tallyhouse.llm.template_syntax import (
    Body,
    Call,
    Conditional,
    BoolOp,
    Expression,
    For,
    Generation,
    If,
    Literal,
    Name,
    Output,
    Set,
    Statement,
    TemplateError,
    parse,
)

Scope = dict[str, Any]
Functions = Mapping[str, Callable[..., Any]]


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    is_sequence_index = isinstance(container, (list, str)) and isinstance(key, int)
    return (
        container[key]
        if is_sequence_index and -len(container) <= key < len(container)
        else None
    )


def _raise_template_error(message: str) -> None:
    raise TemplateError(message)


_FUNCTIONS: Functions = {
    "[]": _get_item,
    "[,]": lambda *items: list(items),
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _text(left) + _text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in items,
    "not in": lambda item, items: item not in items,
    "not": operator.not_,
    "capitalize": lambda value: _text(value).capitalize(),
    "default": lambda value, fallback: fallback if value is None else value,
    "join": lambda items, separator="": _text(separator).join(map(_text, items)),
    "length": len,
    "lower": lambda value: _text(value).lower(),
    "raise_exception": _raise_template_error,
    "replace": lambda value, old, new: _text(value).replace(old, new),
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": lambda value: _text(value).strip(),
    "upper": lambda value: _text(value).upper(),
}


class RenderBuffer:
    """Accumulates rendered text and the code point spans of its generation blocks."""

    def __init__(self):
        self._pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self._pieces.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self._pieces)


RenderStep = Callable[[Scope, RenderBuffer], None]


class Template:
    """A compiled template with exactly one top-level `{% for ... in messages %}` loop.

    Messages are accessible only through that loop, and variables set in it are scoped to one iteration.
    Slices of a conversation can therefore be rendered independently and concatenated into the full output.
    Inside a loop, `loop` exposes index, index0, first, last and length.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        filters: Functions | None = None,
    ):
        functions = {**_FUNCTIONS, **(filters or {})}
        self.tree = _ConstantFolder(constants or {}, functions).body(parse(source))
        loop_indices = [
            i
            for i, node in enumerate(self.tree)
            if isinstance(node, For) and node.items == Name("messages")
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one outermost loop over messages"
            )
        compiler = _ClosureCompiler(functions)
        bound_names = set()
        loop = self.tree[loop_indices[0]]
        self._opening = compiler.body(self.tree[: loop_indices[0]], bound_names)
        self._turns = compiler.loop(loop, bound_names)
        self._closing = compiler.body(self.tree[loop_indices[0] + 1 :], bound_names)

    def render(
        self, messages: Sequence[dict], offset: int = 0, total: int | None = None
    ) -> RenderBuffer:
        """Render a full conversation, or a slice starting at `offset` in a conversation of `total` messages."""
        total = len(messages) if total is None else total
        scope, buffer = {}, RenderBuffer()
        self._opening(scope, RenderBuffer() if offset else buffer)
        self._turns(scope, buffer, messages, offset, total)
        if offset + len(messages) == total:
            self._closing(scope, buffer)
        return buffer


class _ConstantFolder:
    """Evaluates constant expressions, eliminates dead branches and merges adjacent literal outputs."""

    def __init__(self, constants: Mapping[str, Any], functions: Functions):
        self._constants = constants
        self._functions = functions

    def body(self, body: Body) -> Body:
        folded: list[Statement] = []
        for statement in (result for node in body for result in self._statement(node)):
            match folded[-1:], statement:
                case _, Output(Literal(None | "")):
                    pass
                case [Output(Literal(previous))], Output(Literal(current)):
                    folded[-1] = Output(Literal(_text(previous) + _text(current)))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _statement(self, node: Statement) -> Body:
        match node:
            case For(name) | Set(name) if name in self._constants:
                raise TemplateError(f"the constant {name} can't be given another value")
            case Output(value):
                return (Output(self._expression(value)),)
            case Set(name, value):
                return (Set(name, self._expression(value)),)
            case For(name, items, body):
                return (For(name, self._expression(items), self.body(body)),)
            case Generation(body):
                return (Generation(self.body(body)),)
            case If(test, then, otherwise):
                if isinstance(test := self._expression(test), Literal):
                    return self.body(then if test.value else otherwise)
                return (If(test, self.body(then), self.body(otherwise)),)

    def _expression(self, node: Expression) -> Expression:
        match node:
            case Name(name) if name in self._constants:
                return Literal(self._constants[name])
            case Call(function) if function not in self._functions:
                raise TemplateError(f"there is no function or filter {function}")
            case Call(function, arguments):
                arguments = tuple(map(self._expression, arguments))
                if function != "raise_exception" and all(
                    isinstance(argument, Literal) for argument in arguments
                ):
                    return Literal(
                        self._functions[function](
                            *(argument.value for argument in arguments)
                        )
                    )
                return Call(function, arguments)
            case BoolOp(short_circuit_on, left, right):
                if isinstance(left := self._expression(left), Literal):
                    return (
                        left
                        if bool(left.value) == short_circuit_on
                        else self._expression(right)
                    )
                return BoolOp(short_circuit_on, left, self._expression(right))
            case Conditional(test, then, otherwise):
                if isinstance(test := self._expression(test), Literal):
                    return self._expression(then if test.value else otherwise)
                return Conditional(
                    test, self._expression(then), self._expression(otherwise)
                )
        return node


class _ClosureCompiler:
    """Compiles AST nodes to closures. Referencing a variable not yet in `bound_names` fails at compile time."""

    def __init__(self, functions: Functions):
        self._functions = functions

    def body(self, body: Body, bound_names: set[str]) -> RenderStep:
        steps = [self._statement(node, bound_names) for node in body]

        def render_body(scope: Scope, buffer: RenderBuffer) -> None:
            for step in steps:
                step(scope, buffer)

        return steps[0] if len(steps) == 1 else render_body

    def loop(self, node: For, bound_names: set[str]) -> Callable[..., None]:
        body = self.body(node.body, {*bound_names, node.name, "loop"})

        def render_loop(
            scope: Scope,
            buffer: RenderBuffer,
            items: Sequence,
            offset: int = 0,
            total: int | None = None,
        ) -> None:
            length = len(items) if total is None else total
            for i, item in enumerate(items, offset):
                loop_context = {
                    "index0": i,
                    "index": i + 1,
                    "first": i == 0,
                    "last": i + 1 == length,
                    "length": length,
                }
                body({**scope, node.name: item, "loop": loop_context}, buffer)

        return render_loop

    def _statement(self, node: Statement, bound_names: set[str]) -> RenderStep:
        match node:
            case Output(value):
                evaluate = self._expression(value, bound_names)
                return lambda scope, buffer: buffer.write(_text(evaluate(scope)))
            case Set(name, value):
                evaluate = self._expression(value, bound_names)
                bound_names.add(name)
                return lambda scope, _: scope.update({name: evaluate(scope)})
            case If(test, then, otherwise):
                test_fn = self._expression(test, bound_names)
                then_fn = self.body(then, bound_names)
                else_fn = self.body(otherwise, bound_names)
                return lambda scope, buffer: (then_fn if test_fn(scope) else else_fn)(
                    scope, buffer
                )
            case For(_, items):
                evaluate, render_loop = self._expression(items, bound_names), self.loop(
                    node, bound_names
                )
                return lambda scope, buffer: render_loop(
                    scope, buffer, evaluate(scope) or ()
                )
            case Generation(body):
                return _with_generation_span(self.body(body, bound_names))

    def _expression(
        self, node: Expression, bound_names: set[str]
    ) -> Callable[[Scope], Any]:
        match node:
            case Literal(value):
                return lambda _: value
            case Name(name) if name in bound_names:
                return lambda scope: scope.get(name)
            case Name(name):
                raise TemplateError(f"{name} has no value here")
            case Call(function, arguments):
                fn = self._functions[function]
                arg_fns = [
                    self._expression(argument, bound_names) for argument in arguments
                ]
                return lambda scope: fn(*[arg_fn(scope) for arg_fn in arg_fns])
            case BoolOp(short_circuit_on, left, right):
                left_fn = self._expression(left, bound_names)
                right_fn = self._expression(right, bound_names)
                return lambda scope: (
                    left_value
                    if bool(left_value := left_fn(scope)) == short_circuit_on
                    else right_fn(scope)
                )
            case Conditional():
                test_fn, then_fn, else_fn = (
                    self._expression(child, bound_names)
                    for child in (node.test, node.then, node.otherwise)
                )
                return lambda scope: (
                    then_fn(scope) if test_fn(scope) else else_fn(scope)
                )


def _with_generation_span(body: RenderStep) -> RenderStep:
    def render_generation(scope: Scope, buffer: RenderBuffer) -> None:
        start = buffer.length
        span_index = len(buffer.spans)
        body(scope, buffer)
        # Replace the spans of nested generation blocks, which this span already covers.
        buffer.spans[span_index:] = [(start, buffer.length)]

    return render_generation
