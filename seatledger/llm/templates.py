"""A small, sandboxed language for chat templates, compiled to Python closures.

A template has one loop over the messages, with optional text before and after it::

    {{ bos }}{% for message in messages %}<turn>{{ message.role }}
    {% if message.role == 'assistant' %}{% generation %}{{ message.content }}{% endgeneration %}
    {% else %}{{ message.content }}{% endif %}</turn>{% endfor %}

``{% generation %}`` marks the text that a model is trained to generate. ``{% if %}`` supports
``elif`` and ``else`` branches, ``{# ... #}`` is a comment, and a ``-`` inside a tag's delimiters
strips the whitespace on that side.

Expressions are a subset of Python's: literals, the template's constants, ``message.role``,
``message.content``, ``loop.index`` (zero-based), ``loop.length``, ``loop.first``, ``loop.last``,
comparisons, ``and``, ``or``, ``not``, ``+``, ``-``, ``%``, conditionals, and the functions
``trim``, ``upper``, ``lower``, ``title`` and ``length``. They are parsed, never passed to ``eval``,
and cannot access Python object attributes. Anything else is rejected at compile time.

The output of an expression that reads a message is escaped, so keep markup outside it.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Field:
    """A reference to a field of ``Turn``."""

    name: str


@dataclass(frozen=True)
class Apply:
    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Print:
    value: Expression


@dataclass(frozen=True)
class If:
    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class Generation:
    body: Block


Expression = Constant | Field | Apply | Conditional
Statement = Print | If | Generation
Block = tuple[Statement, ...]


class Template(NamedTuple):
    """A template's syntax tree: the blocks before, inside and after the message loop."""

    opening: Block
    turn: Block
    closing: Block


class Turn(NamedTuple):
    """The render context available to a template for one message."""

    role: str
    content: str
    index: int
    length: int
    first: bool
    last: bool


class Rendering:
    """An output buffer holding rendered text and its generation spans, in code points."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


Escape = Callable[[str], str]
Step = Callable[[Turn | None, Rendering], None]
Renderer = Callable[..., Rendering]

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_FIELDS = {"message": ("role", "content"), "loop": ("index", "length", "first", "last")}
_FUNCTIONS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
    "length": len,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Integers only: on a string, % applies formatting, which could be abused to exhaust memory.
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None, escape: Escape = str
) -> Renderer:
    """Parse, constant-fold and compile a template to ``render(messages, first=0, length=None)``.

    ``messages`` are ``(role, content)`` pairs. They may be a slice, starting at index ``first``, of
    a conversation with ``length`` messages. Concatenating the rendered slices gives the same result
    as rendering the full conversation.
    """
    opening, loop_body, closing = (
        _generate(fold_constants(block), escape) for block in parse(source, constants)
    )

    def render(
        messages: Sequence[tuple[str, str]], first: int = 0, length: int | None = None
    ):
        length = first + len(messages) if length is None else length
        output = Rendering()
        if first == 0:
            opening(None, output)
        for index, (role, content) in enumerate(messages, first):
            loop_body(
                Turn(role, content, index, length, index == 0, index == length - 1),
                output,
            )
        if first + len(messages) == length:
            closing(None, output)
        return output

    return render


def parse(source: str, constants: Mapping[str, Any] | None = None) -> Template:
    """Parse a template into a syntax tree, inlining its constants."""
    parser = _Parser(source, constants or {})
    opening, _ = parser.block("for message in messages")
    parser.fields = _FIELDS
    loop_body, _ = parser.block("endfor")
    parser.fields = {}
    return Template(opening, loop_body, parser.block(_Parser.END)[0])


def fold_constants(block: Block) -> Block:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    folded = []
    for node in (statement for node in block for statement in _fold_statement(node)):
        match folded[-1:], node:
            case [Print(Constant(previous))], Print(Constant(current)):
                folded[-1] = Print(Constant(f"{previous}{current}"))
            case _:
                folded.append(node)
    return tuple(folded)


class _Parser:
    END = "the end of the template"

    def __init__(self, source: str, constants: Mapping[str, Any]):
        self._tokens = self._scan(source)
        self._constants = constants
        self._in_generation = False
        self.fields: Mapping[str, Sequence[str]] = {}

    def _scan(self, source: str) -> Iterator[tuple[str, str]]:
        parts = _TAG.split(source)
        tags = parts[1::2]
        for prev_tag, text, next_tag in zip(["", *tags], parts[0::2], [*tags, ""]):
            if re.search(r"\{[{%#]", text):
                raise TemplateError(f"a tag is not closed in {text!r}")
            text = text.lstrip() if prev_tag[-3:-2] == "-" else text
            text = text.rstrip() if next_tag[2:3] == "-" else text
            if text:
                yield "text", text
            if next_tag[:2] in ("{{", "{%"):
                yield next_tag[:2], next_tag[2:-2].removeprefix("-").removesuffix(
                    "-"
                ).strip()
        yield "{%", self.END

    def block(self, *end_tags: str) -> tuple[Block, str]:
        """Parse until one of ``end_tags`` and return the statements and the matched tag."""
        nodes = []
        for kind, content in self._tokens:
            words = content.split()
            if kind == "text":
                nodes.append(Print(Constant(content)))
            elif kind == "{{":
                nodes.append(Print(self._expression(content)))
            elif " ".join(words) in end_tags or (
                words[:1] == ["elif"] and "elif" in end_tags
            ):
                return tuple(nodes), content
            elif words[:1] == ["if"]:
                nodes.append(self._conditional(content.removeprefix("if")))
            elif content == "generation" and not self._in_generation:
                self._in_generation = True
                nodes.append(Generation(self.block("endgeneration")[0]))
                self._in_generation = False
            else:
                break
        raise TemplateError(f"expected {' or '.join(end_tags)}, but found {content}")

    def _conditional(self, condition: str) -> If:
        test = self._expression(condition)
        then, end_tag = self.block("elif", "else", "endif")
        if end_tag.startswith("elif"):
            return If(test, then, (self._conditional(end_tag.removeprefix("elif")),))
        return If(test, then, self.block("endif")[0] if end_tag == "else" else ())

    def _expression(self, source: str) -> Expression:
        try:
            return self._convert(ast.parse(source.strip(), mode="eval").body)
        except SyntaxError as error:
            raise TemplateError(f"not an expression: {source!r}") from error

    def _convert(self, node: ast.expr) -> Expression:
        def build_apply(function: Callable, *arguments: ast.expr) -> Apply:
            return Apply(function, tuple(map(self._convert, arguments)))

        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if isinstance(self._constants.get(name), str | int):
                return Constant(self._constants[name])
            case ast.Attribute(ast.Name(namespace), name) if name in self.fields.get(
                namespace, ()
            ):
                return Field(name)
            case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
                return build_apply(_FUNCTIONS[name], argument)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return build_apply(_OPERATORS[type(op)], operand)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]):
                if type(op) in _OPERATORS:
                    return build_apply(_OPERATORS[type(op)], left, right)
            case ast.List(items) | ast.Tuple(items):
                return build_apply(lambda *values: values, *items)
            case ast.IfExp(test, then, otherwise):
                return Conditional(*map(self._convert, (test, then, otherwise)))
            case ast.BoolOp(op, [first, *rest]):
                left = self._convert(first)
                right = self._convert(
                    ast.BoolOp(op, rest) if len(rest) > 1 else rest[0]
                )
                branches = (right, left) if isinstance(op, ast.And) else (left, right)
                return Conditional(left, *branches)
        raise TemplateError(f"not allowed here: {ast.unparse(node)}")


def _fold_statement(node: Statement) -> Block:
    match node:
        case Print(value):
            match _fold_expression(value):
                # Print each branch separately so that a constant branch is not escaped.
                case Conditional(test, then, otherwise):
                    return (
                        If(
                            test,
                            fold_constants((Print(then),)),
                            fold_constants((Print(otherwise),)),
                        ),
                    )
                case folded:
                    return (Print(folded),)
        case If(test, then, otherwise):
            match _fold_expression(test):
                case Constant(test_value):
                    return fold_constants(then if test_value else otherwise)
                case folded:
                    return (
                        If(folded, fold_constants(then), fold_constants(otherwise)),
                    )
        case Generation(body):
            return (Generation(fold_constants(body)),)


def _fold_expression(node: Expression) -> Expression:
    match node:
        case Apply(function, arguments):
            arguments = tuple(map(_fold_expression, arguments))
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Apply(function, arguments)
            try:
                return Constant(function(*(argument.value for argument in arguments)))
            except (TypeError, ZeroDivisionError) as error:
                raise TemplateError(str(error)) from error
        case Conditional(test, then, otherwise):
            test = _fold_expression(test)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise)
            return Conditional(
                test, _fold_expression(then), _fold_expression(otherwise)
            )
    return node


def _generate(block: Block, escape: Escape) -> Step:
    steps = [_generate_statement(node, escape) for node in block]

    def render_block(turn, output):
        for step in steps:
            step(turn, output)

    return steps[0] if len(steps) == 1 else render_block


def _generate_statement(node: Statement, escape: Escape) -> Step:
    match node:
        case Print(Constant(value)):
            text = str(value)
            return lambda turn, output: output.write(text)
        case Print(value):
            value_fn = _generate_expression(value)
            escape_fn = escape if _reads_message(value) else str
            return lambda turn, output: output.write(escape_fn(str(value_fn(turn))))
        case If(test, then, otherwise):
            test_fn = _generate_expression(test)
            then_fn = _generate(then, escape)
            else_fn = _generate(otherwise, escape)
            return lambda turn, output: (then_fn if test_fn(turn) else else_fn)(
                turn, output
            )
        case Generation(body):
            body_fn = _generate(body, escape)

            def render_generation(turn, output):
                start = output.length
                body_fn(turn, output)
                if output.length > start:
                    output.generated.append((start, output.length))

            return render_generation


def _generate_expression(node: Expression) -> Callable[[Turn], Any]:
    match node:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return operator.attrgetter(name)
        case Apply(function, arguments):
            arg_fns = [_generate_expression(argument) for argument in arguments]
            return lambda turn: function(*[arg_fn(turn) for arg_fn in arg_fns])
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = map(
                _generate_expression, (test, then, otherwise)
            )
            return lambda turn: then_fn(turn) if test_fn(turn) else else_fn(turn)


def _reads_message(node: Expression) -> bool:
    match node:
        case Field(name):
            return name in _FIELDS["message"]
        case Apply(_, arguments):
            return any(map(_reads_message, arguments))
        case Conditional(_, then, otherwise):
            return _reads_message(then) or _reads_message(otherwise)
    return False
