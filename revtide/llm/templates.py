"""A small sandboxed language for chat templates, compiled to Python closures.

    {{ expression }}                                    outputs a value
    {% if test %} {% elif test %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}          once per turn, with loop.index0, loop.first and loop.last
    {% generation %} {% endgeneration %}                marks the text that the model is trained to produce
    {# comment #}

Expressions support literals, constants, ``message.role`` and ``message.text``, ``+``, comparisons, ``in``, ``and``,
``or``, ``not``, ``a if test else b``, and calls to ``FUNCTIONS``. Anything else is rejected at compile time. Nothing
is passed to ``eval``, and Python object attributes are not accessible. A template has at most one loop, so a
conversation can be rendered in a single streaming pass over its turns.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, pairwise, takewhile

FUNCTIONS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
}

# Yielded after each turn to mark where the output can be split safely.
TURN_END = ("", None)

# Yielded at the boundary between adjacent sections of a conversation. It is the only falsy fragment.
_SECTION_BOUNDARY = ()

_MESSAGE_FIELDS = ("role", "text")
_LOOP_VARIABLES = ("loop.index0", "loop.first", "loop.last")
_OPERATORS = {
    ast.Add: operator.add,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_CODE = r"""(?:'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|[^'"])*?"""
_TAG = re.compile(rf"(\{{\{{{_CODE}\}}\}}|\{{%{_CODE}%\}}|\{{#.*?#\}})", re.DOTALL)

# A renderer yields each text fragment with a flag indicating whether it is inside a generation block.
Renderer = Callable[[dict], Iterable[tuple[str, bool | None]]]


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a construct that the sandbox doesn't allow."""


@dataclass
class OutputNode:
    value: ast.expr


@dataclass
class IfNode:
    test: ast.expr
    body: list
    otherwise: list


@dataclass
class ForNode:
    name: str
    body: list


@dataclass
class GenerationNode:
    body: list


def compile_template(
    source: str, constants: Mapping[str, object]
) -> Callable[..., Iterable]:
    """Compile a template to a function from ``(role, text)`` messages to ``(text, is_generated)`` fragments.

    The function can also render one section, given its ``first_turn`` index and whether more turns follow
    (``has_more``). Only the first section includes the text before the loop and only the last includes the text after
    it, so the sections concatenate to the full output.
    """
    render = _compile_node(fold(parse(source), constants), frozenset(), generated=False)

    def render_section(
        messages: Iterable[tuple[str, str]], first_turn: int = 0, has_more: bool = False
    ) -> Iterable:
        fragments = iter(
            render(
                {"messages": messages, "first_turn": first_turn, "goes_on": has_more}
            )
        )
        while first_turn and next(fragments, _SECTION_BOUNDARY):
            pass
        return takewhile(bool, fragments)

    return render_section


def parse(source: str) -> list:
    """Parse a template into a syntax tree."""
    tokens = _TAG.split(source)
    if any(re.search(r"\{[{%#]", text) for text in tokens[::2]):
        raise TemplateError("A tag is opened and never closed.")
    if sum(bool(re.match(r"\{%\s*for\b", tag)) for tag in tokens[1::2]) > 1:
        raise TemplateError("A template may go through the messages only once.")
    return _parse_until(iter(tokens))[0]


def fold(nodes: list, constants: Mapping[str, object]) -> list:
    """Apply constant folding: evaluate constant expressions, prune dead branches and merge adjacent text."""
    folded = []
    for node in chain.from_iterable(_fold_node(node, constants) for node in nodes):
        match folded[-1:], node:
            case [OutputNode(ast.Constant(previous_text))], OutputNode(
                ast.Constant(text)
            ):
                folded[-1] = OutputNode(ast.Constant(f"{previous_text}{text}"))
            case _:
                folded.append(node)
    return folded


def _parse_until(tokens: Iterator[str], *end_tags: str) -> tuple[list, str, str]:
    """Parse up to one of ``end_tags``. Return the parsed nodes and that tag's keyword and argument."""
    nodes = []
    for token in tokens:
        if token.startswith("{{"):
            nodes.append(OutputNode(_parse_expression(token[2:-2])))
        elif token.startswith("{%"):
            keyword, argument = re.fullmatch(
                r"(\w*)\s*(.*)", token[2:-2].strip(), re.DOTALL
            ).groups()
            if keyword in end_tags:
                return nodes, keyword, argument
            nodes.append(_parse_block(keyword, argument, tokens))
        elif token and not token.startswith("{#"):
            nodes.append(OutputNode(ast.Constant(token)))
    if end_tags:
        raise TemplateError(f"The template ends before its {end_tags[-1]}.")
    return nodes, "", ""


def _parse_block(
    keyword: str, argument: str, tokens: Iterator[str]
) -> IfNode | ForNode | GenerationNode:
    if keyword == "if":
        test = _parse_expression(argument)
        body, end_tag, next_test = _parse_until(tokens, "elif", "else", "endif")
        if end_tag == "elif":
            return IfNode(test, body, [_parse_block("if", next_test, tokens)])
        return IfNode(
            test, body, _parse_until(tokens, "endif")[0] if end_tag == "else" else []
        )
    if keyword == "for" and (
        loop_match := re.fullmatch(r"(\w+)\s+in\s+messages", argument)
    ):
        return ForNode(loop_match[1], _parse_until(tokens, "endfor")[0])
    if keyword == "generation" and not argument:
        return GenerationNode(_parse_until(tokens, "endgeneration")[0])
    raise TemplateError(f"Unexpected tag: {keyword} {argument}")


def _parse_expression(code: str) -> ast.expr:
    try:
        return ast.parse(f"({code})", mode="eval").body
    except SyntaxError:
        raise TemplateError(f"Malformed expression: {code.strip()}") from None


def _fold_node(node: object, constants: Mapping[str, object]) -> list:
    match node:
        case OutputNode(value):
            return [OutputNode(_ConstantFolder(constants).visit(value))]
        case IfNode(test, body, else_body):
            test = _ConstantFolder(constants).visit(test)
            body = fold(body, constants)
            else_body = fold(else_body, constants)
            if isinstance(test, ast.Constant):
                return body if test.value else else_body
            return [IfNode(test, body, else_body)]
        case ForNode(name, body):
            return [ForNode(name, fold(body, constants))]
        case GenerationNode(body):
            return [GenerationNode(fold(body, constants))]


class _ConstantFolder(ast.NodeTransformer):
    def __init__(self, constants: Mapping[str, object]):
        self.constants = constants

    def visit(self, node: ast.AST) -> ast.AST:
        if isinstance(node, ast.Name):
            return (
                ast.Constant(self.constants[node.id])
                if node.id in self.constants
                else node
            )
        if isinstance(node, ast.Attribute) or not isinstance(node, ast.expr):
            return node
        node = self.generic_visit(node)
        if any(isinstance(child, ast.Attribute) for child in ast.walk(node)):
            return node
        try:
            return ast.Constant(_compile_expression(node, frozenset())({}))
        except TypeError as error:
            raise TemplateError(f"{ast.unparse(node)}: {error}") from None


def _compile_expression(
    node: ast.expr, allowed_names: frozenset[str]
) -> Callable[[dict], object]:
    """Compile an expression to a closure. The cases below are the sandbox's complete allowlist."""

    def compile_all(*exprs: ast.expr) -> list[Callable]:
        return [_compile_expression(expr, allowed_names) for expr in exprs]

    def compile_call(function: Callable, *exprs: ast.expr) -> Callable:
        arguments = compile_all(*exprs)
        return lambda scope: function(*(argument(scope) for argument in arguments))

    match node:
        case ast.Constant(value):
            return lambda scope: value
        case ast.Attribute(ast.Name(variable), field) if (
            f"{variable}.{field}" in allowed_names
        ):
            return operator.itemgetter(f"{variable}.{field}")
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return compile_call(_OPERATORS[type(op)], left, right)
        case ast.UnaryOp(ast.Not(), operand):
            return compile_call(operator.not_, operand)
        case ast.Tuple(items) | ast.List(items):
            return compile_call(lambda *values: values, *items)
        case ast.Call(ast.Name(function), [argument], []) if function in FUNCTIONS:
            return compile_call(FUNCTIONS[function], argument)
        case ast.BoolOp(op, [first, *rest]):
            head, tail = compile_all(
                first, ast.BoolOp(op, rest) if rest[1:] else rest[0]
            )
            if isinstance(op, ast.And):
                return lambda scope: head(scope) and tail(scope)
            return lambda scope: head(scope) or tail(scope)
        case ast.IfExp(test, body, else_body):
            condition, if_true, if_false = compile_all(test, body, else_body)
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
    raise TemplateError(f"Unknown or not allowed in a template: {ast.unparse(node)}")


def _compile_node(
    node: object, allowed_names: frozenset[str], generated: bool
) -> Renderer:
    match node:
        case list():
            renderers = [
                _compile_node(child, allowed_names, generated) for child in node
            ]
            return lambda scope: chain.from_iterable(
                render(scope) for render in renderers
            )
        case OutputNode(value):
            evaluate = _compile_expression(value, allowed_names)
            return lambda scope: [(str(evaluate(scope)), generated)]
        case IfNode(test, body, else_body):
            condition = _compile_expression(test, allowed_names)
            if_true = _compile_node(body, allowed_names, generated)
            if_false = _compile_node(else_body, allowed_names, generated)
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
        case GenerationNode(body):
            return _compile_node(body, allowed_names, generated=True)
        case ForNode(name, body):
            loop_names = (
                *(f"{name}.{field}" for field in _MESSAGE_FIELDS),
                *_LOOP_VARIABLES,
            )
            render_turn = _compile_node(body, frozenset(loop_names), generated)

            def render_turns(scope: dict) -> Iterator[tuple]:
                first_turn = scope["first_turn"]
                has_more = scope["goes_on"]
                if first_turn:
                    yield _SECTION_BOUNDARY
                for index, (message, lookahead) in enumerate(
                    pairwise(chain(scope["messages"], [None])), first_turn
                ):
                    is_last = lookahead is None and not has_more
                    yield from render_turn(
                        dict(zip(loop_names, (*message, index, index == 0, is_last)))
                    )
                    yield TURN_END
                if has_more:
                    yield _SECTION_BOUNDARY

            return render_turns
