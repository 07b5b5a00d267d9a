"""A small sandboxed template language, compiled to Python closures.

Templates hold text, ``{{ expression }}``, ``{% for name in expression %}``,
``{% if %}`` with ``{% elif %}`` and ``{% else %}``, and ``{% generation %}``,
which marks what a model is trained to write.  Expressions know constants,
names, fields (``message.text`` looks up a key, never a Python attribute),
comparisons, ``and``, ``or``, ``not``, ``+`` and calls of the functions handed
to the compiler; anything else is refused when the template is compiled.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

_TOKEN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_COMPARE = {
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}

Scope = dict[str, Any]
Value = Callable[[Scope], Any]
#: Takes each piece of output, and whether it is marked as generated.
Emit = Callable[[str, bool], None]
Block = Callable[[Scope, Emit, bool], None]


class TemplateError(ValueError):
    """The template isn't one of this language."""


class _Constant:
    """An expression whose value is known when the template is compiled."""

    def __init__(self, value: Any) -> None:
        self.value = value

    def __call__(self, scope: Scope) -> Any:
        return self.value


def _expression(source: str, functions: Mapping[str, Callable]) -> Value:
    try:
        return _value(ast.parse(source.strip(), mode="eval").body, functions)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source.strip()}") from error


def _folded(parts: list[Value], combine: Callable[..., Any]) -> Value:
    """``combine`` applied to the parts' values: now if all are constant, else at each rendering."""
    if all(isinstance(part, _Constant) for part in parts):
        return _Constant(combine(*(part.value for part in parts)))
    return lambda scope: combine(*(part(scope) for part in parts))


def _value(node: ast.expr, functions: Mapping[str, Callable]) -> Value:
    def inner(child: ast.expr) -> Value:
        return _value(child, functions)

    match node:
        case ast.Constant(value=str() | int() | float() | bool() | None as value):
            return _Constant(value)
        case ast.Name(id=name):
            return lambda scope: scope[name]
        case ast.Attribute(value=whole, attr=key):
            return _folded([inner(whole)], lambda record: record[key])
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            return _folded([inner(left), inner(right)], operator.add)
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            return _folded([inner(operand)], operator.not_)
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _COMPARE:
            return _folded([inner(left), inner(right)], _COMPARE[type(op)])
        case ast.BoolOp(op=op, values=values):
            parts, stop = [inner(value) for value in values], isinstance(op, ast.Or)

            def decide(values: Iterator) -> object:
                """The first value that settles the matter, or else the last one."""
                for value in values:
                    if bool(value) == stop:
                        break
                return value

            if all(isinstance(part, _Constant) for part in parts):
                return _Constant(decide(part.value for part in parts))
            return lambda scope: decide(part(scope) for part in parts)
        case ast.Call(func=ast.Name(id=name), args=args, keywords=[]) if name in functions:
            return _folded([inner(arg) for arg in args], functions[name])
    raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")


def _text(value: Value) -> Block:
    if isinstance(value, _Constant):
        fixed = str(value.value)
        return lambda scope, emit, generated: emit(fixed, generated)
    return lambda scope, emit, generated: emit(str(value(scope)), generated)


def _sequence(parts: list[Value | Block], texts: list[bool]) -> Block:
    """Blocks in a row; neighbouring constant texts become one."""
    blocks: list[Block] = []
    constant = ""
    for part, is_text in zip(parts, texts):
        if is_text and isinstance(part, _Constant):
            constant += str(part.value)
            continue
        if constant:
            blocks.append(_text(_Constant(constant)))
            constant = ""
        blocks.append(_text(part) if is_text else part)
    if constant:
        blocks.append(_text(_Constant(constant)))

    def run(scope: Scope, emit: Emit, generated: bool) -> None:
        for block in blocks:
            block(scope, emit, generated)

    return run


def _loop(name: str, items: Value, body: Block) -> Block:
    def run(scope: Scope, emit: Emit, generated: bool) -> None:
        for item in items(scope):
            body(scope | {name: item}, emit, generated)

    return run


def _choice(branches: list[tuple[Value, Block]]) -> Block:
    """The first branch whose condition holds; branches known never to hold are left out."""
    possible = [(test, body) for test, body in branches if not isinstance(test, _Constant) or test.value]

    def run(scope: Scope, emit: Emit, generated: bool) -> None:
        for test, body in possible:
            if test(scope):
                return body(scope, emit, generated)

    return run


class _Parser:
    def __init__(self, template: str, functions: Mapping[str, Callable]) -> None:
        self._tokens = [token for token in _TOKEN.split(template) if token]
        self._functions = functions

    def block(self, ends: tuple[str, ...]) -> tuple[Block, str]:
        """Everything up to one of the tags in ``ends``, and that tag."""
        parts: list[Value | Block] = []
        texts: list[bool] = []
        while self._tokens:
            token = self._tokens.pop(0)
            if token.startswith("{{"):
                parts.append(_expression(token[2:-2], self._functions))
            elif not token.startswith("{%"):
                parts.append(_Constant(token))
            else:
                tag = token[2:-2].strip()
                word = tag.partition(" ")[0]
                if word in ends:
                    return _sequence(parts, texts), tag
                parts.append(self._tag(word, tag))
                texts.append(False)
                continue
            texts.append(True)
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return _sequence(parts, texts), ""

    def _tag(self, word: str, tag: str) -> Block:
        if word == "generation":
            body, _ = self.block(("endgeneration",))
            return lambda scope, emit, generated: body(scope, emit, True)
        if found := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", tag, re.DOTALL):
            body, _ = self.block(("endfor",))
            return _loop(found[1], _expression(found[2], self._functions), body)
        if word == "if":
            branches = []
            while word in ("if", "elif"):
                test = _expression(tag.partition(" ")[2], self._functions)
                body, tag = self.block(("elif", "else", "endif"))
                branches.append((test, body))
                word = tag.partition(" ")[0]
            if word == "else":
                branches.append((_Constant(True), self.block(("endif",))[0]))
            return _choice(branches)
        raise TemplateError(f"unknown tag: {tag}")


def compile_template(template: str, functions: Mapping[str, Callable] = {}) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """A function from a scope of names to the rendered text and the spans marked as generated."""
    body, _ = _Parser(template, functions).block(())

    def render(scope: Scope) -> tuple[str, list[tuple[int, int]]]:
        pieces: list[str] = []
        spans: list[tuple[int, int]] = []
        length = 0

        def emit(piece: str, generated: bool) -> None:
            nonlocal length
            pieces.append(piece)
            if generated and piece:
                spans.append((length, length + len(piece)))
            length += len(piece)

        body(scope, emit, False)
        return "".join(pieces), spans

    return render
