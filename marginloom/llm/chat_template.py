"""Compile chat templates into Python closures through parsing, constant folding and closure generation.

    {{ value }}   {# comment #}   {% set name = value %}
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}     exactly once, at the top level
    {% generation %} ... {% endgeneration %}           marks text included in the training loss

A `-` just inside a delimiter trims the whitespace outside it. Expressions support literals, names, fields,
`+`, `-`, `%`, comparisons, `and`, `or`, `not`, `a if test else b`, and the functions `trim`, `upper`,
`lower`, `title` and `length`. The loop body can access `message.role`, `message.content`, `loop.index`,
`loop.index0`, `loop.first`, `loop.last` and `loop.length`. Variables it sets are scoped to one iteration.

No other syntax is supported. Field access resolves dictionary keys, never attributes, and nothing is passed
to `eval`, so a template cannot access the host that renders it.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import Any, NamedTuple

_STRING_LITERAL_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG_PATTERN = re.compile(
    rf"""(\{{#.*?#\}}|\{{[{{%](?:{_STRING_LITERAL_PATTERN}|[^'"])*?[%}}]\}})""",
    re.DOTALL,
)
_LITERALS = {"true": True, "false": False, "none": None}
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
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


class Node(NamedTuple):
    """A syntax tree node. Its `value` is a constant, a name or a function, depending on `kind`."""

    kind: str
    value: Any = None
    children: Sequence[Node] = ()


@dataclass
class RenderedText:
    """Output buffer of rendered text, with the code point spans covered by generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, value: object) -> None:
        """Append a value as text."""
        self.pieces.append(_as_text(value))
        self.length += len(self.pieces[-1])

    @property
    def text(self) -> str:
        """The text written so far."""
        return "".join(self.pieces)


Closure = Callable[[dict, RenderedText], Any]


def compile_template(
    source: str, constants: Mapping[str, object]
) -> Callable[[Sequence[dict], int, int], RenderedText]:
    """Compile a template into a render function.

    The function takes consecutive messages, the index of the first one, and the conversation's total turn
    count. Content before the loop is emitted with the first turn and content after it with the last, so
    concatenating the rendered parts is equivalent to rendering the whole conversation.
    """
    nodes = fold_constants(parse(source), {**_LITERALS, **constants}, set()).children
    loop_indices = [i for i, node in enumerate(nodes) if node.kind == "for"]
    if len(loop_indices) != 1:
        raise TemplateError("a template needs exactly one loop over the messages")
    loop = nodes[loop_indices[0]]
    prologue = _compile_node(Node("block", children=nodes[: loop_indices[0]]))
    epilogue = _compile_node(Node("block", children=nodes[loop_indices[0] + 1 :]))
    loop_body = _compile_node(loop.children[0])
    loop_var = loop.value

    def render(
        messages: Sequence[dict], first_turn: int, num_turns: int
    ) -> RenderedText:
        scope, output = {}, RenderedText()
        prologue(scope, output if first_turn == 0 else RenderedText())
        for index, message in enumerate(messages, first_turn):
            loop_state = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == num_turns - 1,
            }
            loop_body(
                {
                    **scope,
                    loop_var: message,
                    "loop": {**loop_state, "length": num_turns},
                },
                output,
            )
        if first_turn + len(messages) == num_turns:
            epilogue(scope, output)
        return output

    return render


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    return _parse_block(_tokenize(source), until=("end",))[0]


def fold_constants(
    node: Node, constants: Mapping[str, object], variables: set[str]
) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text nodes."""
    if node.kind == "name" and node.value not in variables:
        if node.value not in constants:
            raise TemplateError(f"unknown name {node.value!r}")
        return Node("constant", constants[node.value])
    if node.kind in ("set", "for") and node.value in constants:
        raise TemplateError(f"{node.value!r} is a constant")
    if node.kind == "for":
        variables = variables | {node.value, "loop"}
    children = [fold_constants(child, constants, variables) for child in node.children]
    is_constant = [child.kind == "constant" for child in children]
    match node.kind:
        case "set":
            variables.add(node.value)
        case "call" if all(is_constant):
            try:
                return Node(
                    "constant", node.value(*[child.value for child in children])
                )
            except (TypeError, LookupError, ArithmeticError) as error:
                raise TemplateError(str(error)) from error
        case "if" if is_constant[0]:
            return children[1] if children[0].value else children[2]
        case "and" | "or" if is_constant[0]:
            return children[bool(children[0].value) == (node.kind == "and")]
        case "output" if is_constant[0]:
            return Node("text", _as_text(children[0].value))
        case "block":
            children = _merge_adjacent_text(children)
    return node._replace(children=tuple(children))


def _as_text(value: object) -> str:
    return "" if value is None else str(value)


def _merge_adjacent_text(nodes: Sequence[Node]) -> list[Node]:
    merged: list[Node] = []
    for node in chain.from_iterable(
        outer.children if outer.kind == "block" else [outer] for outer in nodes
    ):
        if node.kind == "text" and merged and merged[-1].kind == "text":
            merged[-1] = Node("text", merged[-1].value + node.value)
        elif node != Node("text", ""):
            merged.append(node)
    return merged


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield `(kind, content)` tokens for text and tags. A statement's kind is `%` plus its keyword."""
    pieces = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(pieces[::2], pieces[1::2], pieces[2::2]):
        if re.search(r"\{[{%#]", text) or tag[:2] + tag[-2:] not in (
            "",
            "{{}}",
            "{%%}",
            "{##}",
        ):
            raise TemplateError(f"a tag is not closed in {text + tag!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "text", text.rstrip() if tag[2:3] == "-" else text
        tag_body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "output", tag_body
        elif tag.startswith("{%"):
            keyword, content = re.fullmatch(
                r"(\w*)\s*(.*)", tag_body, re.DOTALL
            ).groups()
            yield f"%{keyword}", content
    yield "end", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], until: Sequence[str]
) -> tuple[Node, str, str]:
    """Parse statements up to a token kind in `until`. Return the block and that token's kind and content."""
    nodes = []
    while True:
        kind, content = next(tokens)
        if kind in until:
            return Node("block", children=nodes), kind, content
        if kind == "text":
            nodes.append(Node("text", content))
        elif kind == "output":
            nodes.append(Node("output", children=[_parse_expression(content)]))
        elif kind == "%if":
            nodes.append(_parse_conditional(tokens, content))
        elif kind == "%generation":
            nodes.append(
                Node(
                    "generation", children=[_parse_block(tokens, ["%endgeneration"])[0]]
                )
            )
        elif kind == "%set" and (
            match := re.fullmatch(r"(\w+)\s*=(.+)", content, re.DOTALL)
        ):
            nodes.append(Node("set", match[1], [_parse_expression(match[2])]))
        elif (
            kind == "%for"
            and "end" in until
            and (match := re.fullmatch(r"(\w+)\s+in\s+messages", content))
        ):
            nodes.append(Node("for", match[1], [_parse_block(tokens, ["%endfor"])[0]]))
        else:
            raise TemplateError(f"unexpected {kind.lstrip('%')} {content}".strip())


def _parse_conditional(tokens: Iterator[tuple[str, str]], condition: str) -> Node:
    then_branch, kind, content = _parse_block(tokens, ["%elif", "%else", "%endif"])
    if kind == "%elif":
        else_branch = _parse_conditional(tokens, content)
    else:
        else_branch = (
            _parse_block(tokens, ["%endif"])[0] if kind == "%else" else Node("block")
        )
    return Node("if", children=[_parse_expression(condition), then_branch, else_branch])


def _parse_expression(source: str) -> Node:
    try:
        return _convert_ast(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read the expression {source!r}") from error


def _convert_ast(expr: ast.expr) -> Node:
    """Convert a Python AST expression to a template node, rejecting unsupported syntax."""

    def make_node(kind: str, value: object, *children: ast.expr) -> Node:
        return Node(kind, value, [_convert_ast(child) for child in children])

    match expr:
        case ast.Constant(value):
            return Node("constant", value)
        case ast.Name(name):
            return Node("name", name)
        case ast.Attribute(obj, str(key)) | ast.Subscript(
            obj, ast.Constant(str(key))
        ) if (key[:1] != "_"):
            return make_node("call", operator.itemgetter(key), obj)
        case ast.List(items) | ast.Tuple(items) if items:
            return make_node("call", lambda *values: values, *items)
        case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
            return make_node("call", _FUNCTIONS[name], argument)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return make_node("call", _OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return make_node("call", _OPERATORS[type(op)], left, right)
        case ast.BoolOp(op, [left, *rest]):
            right = ast.BoolOp(op, rest) if len(rest) > 1 else rest[0]
            return make_node(
                "and" if isinstance(op, ast.And) else "or", None, left, right
            )
        case ast.IfExp(condition, then_branch, else_branch):
            return make_node("if", None, condition, then_branch, else_branch)
    raise TemplateError(f"{ast.unparse(expr)!r} is not allowed in a template")


def _compile_node(node: Node) -> Closure:
    """Compile a node into a closure that evaluates it against a variable scope and an output buffer."""
    value = node.value
    children = [_compile_node(child) for child in node.children]

    def render_block(scope: dict, output: RenderedText) -> None:
        for child in children:
            child(scope, output)

    def render_generation(scope: dict, output: RenderedText) -> None:
        start = output.length
        prior_span_count = len(output.spans)
        render_block(scope, output)
        output.spans[prior_span_count:] = [(start, output.length)]

    closures: dict[str, Closure] = {
        "constant": lambda scope, output: value,
        "name": lambda scope, output: scope.get(value),
        "call": lambda scope, output: value(
            *[child(scope, output) for child in children]
        ),
        "and": lambda scope, output: children[0](scope, output)
        and children[1](scope, output),
        "or": lambda scope, output: children[0](scope, output)
        or children[1](scope, output),
        "if": lambda scope, output: children[1 if children[0](scope, output) else 2](
            scope, output
        ),
        "set": lambda scope, output: scope.update({value: children[0](scope, output)}),
        "text": lambda scope, output: output.write(value),
        "output": lambda scope, output: output.write(children[0](scope, output)),
        "block": render_block,
        "generation": render_generation,
    }
    return closures[node.kind]
