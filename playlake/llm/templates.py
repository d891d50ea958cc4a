"""A chat template compiler that parses source to an AST, folds constants and generates Python closures.

The language is a safe subset of the Jinja syntax used by model repositories:

- `{{ expression }}`, `{# comment #}`, and `-` inside a delimiter to strip adjacent whitespace
- `{% if %}`, `{% elif %}`, `{% else %}`, `{% set name = expression %}`
- one `{% for message in messages %}` at the top level, with `message.role`, `message.content` and `loop.index`,
  `loop.index0`, `loop.length`, `loop.first` and `loop.last`
- `{% generation %}`, which marks its output as a training target
- literals, lists, `a.b`, `a[b]`, `+ - % ~`, comparisons, `in`, `and or not`, `a if b else c`, and `value | filter`

Templates are sandboxed by construction: values are plain data, dot access is only a key lookup, only `FILTERS` can be
called, and the only loop is over the messages. A value that exceeds `MAX_SIZE` plus `MAX_GROWTH` times the message size
raises an error and is never truncated. Rendering is stateless across messages, so the messages of a conversation can be
rendered on any executor, in any order.
"""

import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

MAX_SIZE, MAX_GROWTH = 1 << 18, 16


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


def escape(text: str) -> str:
    """Escape backslashes and `<|`, the prefix of all special tokens. Reversed by `unescape`."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_line(text: str) -> str:
    """Apply `escape` and also escape newlines, so the text stays on one line."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    return re.sub(
        r"\\(.)",
        lambda match: "\n" if match[1] == "n" else match[1],
        text,
        flags=re.DOTALL,
    )


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    return container.get(key) if isinstance(container, dict) else container[key]


FILTERS = {
    "escape": escape,
    "escape_line": escape_line,
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "replace": str.replace,
    "length": len,
}
_FUNCTIONS = FILTERS | {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda a, b: operator.index(a) % b,
    "~": lambda a, b: _to_text(a) + _to_text(b),
    "not": operator.not_,
    "item": _get_item,
    "list": lambda *items: list(items),
}
# Binary operators, from lowest to highest precedence. Unary `not` binds between `and` and the comparisons.
_PRECEDENCE_LEVELS = [
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("~",),
    ("+", "-"),
    ("%",),
]
_COMPARISON_LEVEL = 2
_LITERALS = {"true": True, "false": False, "none": None}
_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_RE = re.compile(
    rf"\{{#.*?#\}}|\{{([{{%])(-?)((?:{_STRING_PATTERN}|[^'\"])*?)(-?)[}}%]\}}",
    re.DOTALL,
)
_TOKEN_RE = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL)
# String literals use Python's escape sequences. Any other backslash is treated literally.
_LITERAL_ESCAPE_RE = re.compile(
    r"""\\(?:[abfnrtv\\'"]|[0-3]?[0-7]{1,2}|x\w{2}|u\w{4}|U\w{8})""", re.ASCII
)
# Scope key for the value size limit. Template identifiers can't start with an underscore, so it can't collide.
_BUDGET_KEY = "_budget"
# Functions whose result can be larger than any of their arguments.
_EXPANDING_FUNCTIONS = {"+", "~", "list", "replace", "escape", "escape_line"}


def _parse_string_literal(token: str) -> str:
    try:
        text = _LITERAL_ESCAPE_RE.sub(
            lambda match: match[0].encode().decode("unicode_escape"), token[1:-1]
        )
        return text.encode().decode()
    except UnicodeError as error:
        raise TemplateError(f"{token} has an escape that names no character") from error


def _size(value: Any) -> int:
    """Estimate the rendered size of a value in characters."""
    if isinstance(value, list | dict):
        return 1 + sum(
            1 + _size(item)
            for item in (value.values() if isinstance(value, dict) else value)
        )
    return len(value) if isinstance(value, str) else (value or 0).bit_length()


def _call_with_budget(name: str, arguments: list, budget: int) -> Any:
    """Call one of `_FUNCTIONS`, raising `TemplateError` if its estimated result size exceeds `budget`."""
    if name in _EXPANDING_FUNCTIONS:
        size = sum(map(_size, arguments))
        if name == "replace" and len(arguments) > 2:
            size += str.count(*arguments[:2]) * len(arguments[2])
        if size > budget:
            raise TemplateError(
                f"{name} would give a value of more than {budget} characters"
            )
    return _FUNCTIONS[name](*arguments)


class Const(NamedTuple):
    value: Any


class Name(NamedTuple):
    name: str


class Apply(NamedTuple):
    """A call to one of `_FUNCTIONS`, or a short-circuiting `if`, `and` or `or`."""

    function: str
    arguments: tuple


class Output(NamedTuple):
    value: Const | Name | Apply


class Set(NamedTuple):
    name: str
    value: Const | Name | Apply


class If(NamedTuple):
    condition: Const | Name | Apply
    then: list
    otherwise: list


class Generation(NamedTuple):
    body: list


class For(NamedTuple):
    name: str
    body: list


class _TagParser:
    """Tokenizer and recursive-descent expression parser for a single tag."""

    def __init__(self, source: str):
        self.source = source.strip()
        self.tokens = _TOKEN_RE.findall(source)[::-1]

    def accept(self, *options: str) -> str | None:
        return self.tokens.pop() if self.tokens and self.tokens[-1] in options else None

    def take(self, pattern: str) -> str:
        if not self.tokens or not re.fullmatch(pattern, self.tokens[-1], re.DOTALL):
            raise TemplateError(
                f"cannot read '{self.source}' at {self.tokens[-1] if self.tokens else 'its end'}"
            )
        return self.tokens.pop()

    def name(self) -> str:
        return self.take(r"[A-Za-z]\w*")

    def finished(self, result: Any = None) -> Any:
        if self.tokens:
            self.take("")
        return result

    def expression(self):
        value = self._binary(0)
        if not self.accept("if"):
            return value
        return Apply(
            "if",
            (
                self._binary(0),
                value,
                self.expression() if self.accept("else") else Const(None),
            ),
        )

    def _binary(self, level: int):
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix()
        if level == _COMPARISON_LEVEL and self.accept("not"):
            return Apply("not", (self._binary(level),))
        left = self._binary(level + 1)
        while symbol := self.accept(*_PRECEDENCE_LEVELS[level]):
            function = self.take("in") if symbol == "not" else symbol
            is_chain = (
                symbol in ("and", "or")
                and isinstance(left, Apply)
                and left.function == symbol
            )
            left = Apply(
                function,
                (*(left.arguments if is_chain else [left]), self._binary(level + 1)),
            )
            left = Apply("not", (left,)) if symbol == "not" else left
        return left

    def _postfix(self):
        value = self._atom()
        while symbol := self.accept(".", "[", "|"):
            if symbol == "|":
                function = self.take("|".join(FILTERS))
                value = Apply(
                    function, (value, *(self._until(")") if self.accept("(") else ()))
                )
            else:
                value = Apply(
                    "item",
                    (
                        value,
                        *([Const(self.name())] if symbol == "." else self._until("]")),
                    ),
                )
        return value

    def _until(self, closing_token: str) -> list:
        values = []
        while not self.accept(closing_token):
            if values:
                self.take(",")
            values.append(self.expression())
        return values

    def _atom(self):
        token = self.take(rf"{_STRING_PATTERN}|[0-9]+|[A-Za-z]\w*|[(\[]")
        if token == "(":
            value = self.expression()
            self.take(r"\)")
            return value
        if token == "[":
            return Apply("list", tuple(self._until("]")))
        if token[0] in "'\"":
            return Const(_parse_string_literal(token))
        if token.isdigit():
            return Const(int(token))
        return (
            Const(_LITERALS[token.lower()])
            if token.lower() in _LITERALS
            else Name(token)
        )


def _scan(source: str) -> Iterator[Output | _TagParser]:
    position, strip_leading = 0, False
    for match in [*_TAG_RE.finditer(source), None]:
        text = source[position : match and match.start()]
        if "{{" in text or "{%" in text:
            raise TemplateError(f"a tag is left open in {text!r}")
        text = text.lstrip() if strip_leading else text
        yield Output(Const(text.rstrip() if match and match[2] else text))
        if match:
            position = match.end()
            strip_leading = bool(match[4])
            tag = _TagParser(match[3] or "")
            if match[1]:
                yield tag if match[1] == "%" else Output(tag.finished(tag.expression()))


def _parse_body(
    parts: Iterator[Output | _TagParser], *terminators: str
) -> tuple[list, str | None, _TagParser | None]:
    """Parse up to a tag that starts with one of `terminators`. Return (statements, terminator, rest of the tag)."""
    body = []
    for part in parts:
        if isinstance(part, Output):
            body.append(part)
        elif terminator := part.accept(*terminators):
            return body, terminator, part if terminator == "elif" else part.finished()
        else:
            body.append(_parse_statement(part, parts))
    if terminators:
        raise TemplateError(f"{terminators[0]} is missing")
    return body, None, None


def _parse_statement(tag: _TagParser, parts: Iterator[Output | _TagParser]):
    keyword = tag.take("if|for|set|generation")
    if keyword == "if":
        return _parse_if(tag, parts)
    if keyword == "generation":
        return tag.finished(Generation(_parse_body(parts, "endgeneration")[0]))
    name = tag.name()
    if keyword == "set":
        tag.take("=")
        return tag.finished(Set(name, tag.expression()))
    tag.take("in")
    tag.take("messages")
    return tag.finished(For(name, _parse_body(parts, "endfor")[0]))


def _parse_if(tag: _TagParser, parts: Iterator[Output | _TagParser]) -> If:
    condition = tag.finished(tag.expression())
    then_body, terminator, elif_tag = _parse_body(parts, "endif", "elif", "else")
    if terminator == "elif":
        return If(condition, then_body, [_parse_if(elif_tag, parts)])
    return If(
        condition,
        then_body,
        _parse_body(parts, "endif")[0] if terminator == "else" else [],
    )


def parse(source: str) -> list:
    """Parse a template into an AST, returned as a list of statements."""
    return _parse_body(_scan(source))[0]


def _fold_expression(node, bindings: dict):
    """Constant-fold an expression. `bindings` maps each defined name to a `Const`, or a `Name` if set at render time."""
    if isinstance(node, Const):
        return node
    if isinstance(node, Name):
        if node.name not in bindings:
            raise TemplateError(f"{node.name} is not defined here")
        return bindings[node.name]
    if node.function in ("and", "or"):
        return _fold_boolean_chain(node, bindings)
    first = _fold_expression(node.arguments[0], bindings) if node.arguments else None
    if node.function == "if" and isinstance(first, Const):
        return _fold_expression(node.arguments[1 if first.value else 2], bindings)
    arguments = (
        (
            first,
            *(_fold_expression(argument, bindings) for argument in node.arguments[1:]),
        )
        if node.arguments
        else ()
    )
    if not all(isinstance(argument, Const) for argument in arguments):
        return Apply(node.function, arguments)
    try:
        return Const(
            _call_with_budget(
                node.function, [argument.value for argument in arguments], MAX_SIZE
            )
        )
    except (TypeError, LookupError, ArithmeticError) as error:
        raise TemplateError(f"{node.function} fails: {error}") from error


def _fold_boolean_chain(node: Apply, bindings: dict):
    """Fold an `and` or `or` chain. A constant operand either short-circuits it or is dropped, unless it is last."""
    operands = []
    for position, argument in enumerate(node.arguments, 1):
        operand = _fold_expression(argument, bindings)
        short_circuits = isinstance(operand, Const) and bool(operand.value) == (
            node.function == "or"
        )
        if (
            short_circuits
            or not isinstance(operand, Const)
            or position == len(node.arguments)
        ):
            operands.append(operand)
        if short_circuits:
            break
    return Apply(node.function, tuple(operands)) if len(operands) > 1 else operands[0]


def fold_constants(body: list, bindings: dict) -> list:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text outputs."""
    folded = []
    for node in (
        result for statement in body for result in _fold_statement(statement, bindings)
    ):
        if isinstance(node, Output) and isinstance(node.value, Const):
            text = _to_text(node.value.value)
            if (
                folded
                and isinstance(folded[-1], Output)
                and isinstance(folded[-1].value, Const)
            ):
                text = _call_with_budget(
                    "~", [folded.pop().value.value, text], MAX_SIZE
                )
            folded += [Output(Const(text))] if text else []
        else:
            folded.append(node)
    return folded


def _fold_statement(node, bindings: dict) -> list:
    if isinstance(node, Output):
        return [Output(_fold_expression(node.value, bindings))]
    if isinstance(node, Generation):
        return [Generation(fold_constants(node.body, bindings))]
    if isinstance(node, For):
        return [
            For(
                node.name,
                fold_constants(
                    node.body,
                    bindings | {name: Name(name) for name in (node.name, "loop")},
                ),
            )
        ]
    if isinstance(node, Set):
        value = _fold_expression(node.value, bindings)
        bindings[node.name] = value if isinstance(value, Const) else Name(node.name)
        return [] if isinstance(value, Const) else [Set(node.name, value)]
    condition = _fold_expression(node.condition, bindings)
    if isinstance(condition, Const):
        return fold_constants(
            node.then if condition.value else node.otherwise, bindings
        )
    branch_scopes = [dict(bindings), dict(bindings)]
    branches = [
        fold_constants(body, scope)
        for body, scope in zip((node.then, node.otherwise), branch_scopes)
    ]
    # A name assigned in either branch is no longer constant, so both branches must set it at render time.
    for name in sorted(
        {
            name
            for scope in branch_scopes
            for name in scope
            if scope[name] is not bindings.get(name)
        }
    ):
        for branch, scope in zip(branches, branch_scopes):
            branch.append(Set(name, scope.get(name, Const(None))))
        bindings[name] = Name(name)
    return [If(condition, *branches)]


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the half-open code point spans produced by `generation` blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _compile_expression(node) -> Callable[[dict], Any]:
    if isinstance(node, Const):
        return lambda scope: node.value
    if isinstance(node, Name):
        return operator.itemgetter(node.name)
    arguments = [_compile_expression(argument) for argument in node.arguments]
    if node.function == "if":
        condition, then, otherwise = arguments
        return lambda scope: then(scope) if condition(scope) else otherwise(scope)
    if node.function in ("and", "or"):

        def evaluate_boolean_chain(scope: dict) -> Any:
            for argument in arguments:
                if bool(value := argument(scope)) == (node.function == "or"):
                    break
            return value

        return evaluate_boolean_chain
    if node.function in _EXPANDING_FUNCTIONS:
        return lambda scope: _call_with_budget(
            node.function,
            [argument(scope) for argument in arguments],
            scope[_BUDGET_KEY],
        )
    function = _FUNCTIONS[node.function]
    return lambda scope: function(*[argument(scope) for argument in arguments])


def _compile_body(body: list) -> Callable[[dict, RenderBuffer], None]:
    statements = [_compile_statement(node) for node in body]

    def render_body(scope: dict, out: RenderBuffer) -> None:
        for statement in statements:
            statement(scope, out)

    return render_body


def _compile_statement(node) -> Callable[[dict, RenderBuffer], None]:
    if isinstance(node, For):
        raise TemplateError(
            "the loop over the messages must be the only one, and at the top level"
        )
    if isinstance(node, If):
        condition, then, otherwise = _compile_expression(node.condition), *map(
            _compile_body, (node.then, node.otherwise)
        )
        return lambda scope, out: (then if condition(scope) else otherwise)(scope, out)
    if isinstance(node, Generation):
        body = _compile_body(node.body)

        def render_generation(scope: dict, out: RenderBuffer) -> None:
            start, n_spans = out.length, len(out.spans)
            body(scope, out)
            out.spans[n_spans:] = [(start, out.length)]

        return render_generation
    value = _compile_expression(node.value)
    if isinstance(node, Set):
        return lambda scope, out: scope.update({node.name: value(scope)})
    return lambda scope, out: out.write(_to_text(value(scope)))


def compile_template(
    source: str, variables: Mapping[str, str | int | bool | None] | None = None
) -> Callable[[RenderBuffer, str, str, int, int], None]:
    """Compile a template into a function that renders one message to a buffer.

    The function takes the buffer, the message's role, content and index, and the conversation length. Content before
    the loop is rendered with the first message, and content after it with the last. `variables`, such as
    `add_generation_prompt`, are compile-time constants.
    """
    if not all(
        isinstance(value, str | int | None) for value in (variables or {}).values()
    ):
        raise TemplateError("variables must be text, integers, booleans or None")
    try:
        body = fold_constants(
            parse(source),
            {name: Const(value) for name, value in (variables or {}).items()},
        )
    except RecursionError as error:
        raise TemplateError("the template is nested too deeply") from error
    loop_pos = next(
        (position for position, node in enumerate(body) if isinstance(node, For)), None
    )
    if loop_pos is None:
        raise TemplateError("the template has no loop over the messages")
    loop_var, (prefix, loop_body, suffix) = body[loop_pos].name, map(
        _compile_body, (body[:loop_pos], body[loop_pos].body, body[loop_pos + 1 :])
    )

    def render(
        out: RenderBuffer, role: str, content: str, index: int, length: int
    ) -> None:
        loop = {
            "index0": index,
            "index": index + 1,
            "length": length,
            "first": index == 0,
            "last": index == length - 1,
        }
        budget = MAX_SIZE + MAX_GROWTH * (len(role) + len(content))
        if loop["first"]:
            prefix({_BUDGET_KEY: MAX_SIZE}, out)
        loop_body(
            {
                loop_var: {"role": role, "content": content},
                "loop": loop,
                _BUDGET_KEY: budget,
            },
            out,
        )
        if loop["last"]:
            suffix({_BUDGET_KEY: MAX_SIZE}, out)

    return render
