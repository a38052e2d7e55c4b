"""A small template language for chat formats, compiled to Python closures.

Templates may print values, loop over messages, choose between cases and mark
generated text; nothing else. They call no functions, reach no attributes of
Python objects and loop only over what they are given, so a template from an
untrusted source can do no harm.

    {% for m in messages %}<s>{{ m.role }}: {{ m.text | trim }}</s>{% endfor %}

Tags: ``for``/``endfor``, ``if``/``elif``/``else``/``endif``, and
``generation``/``endgeneration`` around text a model should learn to write.
Expressions: strings, whole numbers, true, false, none, names, ``a.b``, ``~``
(joins texts), ``==``, ``!=``, ``not``, ``and``, ``or``, brackets and
``| filter``. In a loop, ``loop.first``, ``loop.last`` and ``loop.index`` are
set.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

_PIECES = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[~|().])|(?P<end>$))""", re.S)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}
_WORDS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template is not written in the template language."""


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    path: tuple[str, ...]


@dataclass(frozen=True)
class Apply:
    """An operator or filter on expressions."""
    function: Callable
    parts: tuple


@dataclass(frozen=True)
class Print:
    value: object


@dataclass(frozen=True)
class If:
    test: object
    yes: tuple
    no: tuple


@dataclass(frozen=True)
class For:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _shown(value) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Recursive descent over one expression; folds what is constant."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        while not self.tokens or self.tokens[-1][0] != "end":
            if not (m := _TOKENS.match(source, at)):
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()

    def take(self, *values: str) -> str | None:
        if self.tokens[0][0] in ("sign", "name") and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def parse(self):
        value = self.either()
        if self.tokens[0][0] != "end":
            raise TemplateError(f"did not expect {self.tokens[0][1]!r}")
        return value

    def apply(self, function: Callable, *parts):
        if all(isinstance(p, Const) for p in parts):
            return Const(function(*(p.value for p in parts)))
        return Apply(function, parts)

    def either(self):
        left = self.both()
        while self.take("or"):
            left = self.apply(lambda a, b: a or b, left, self.both())
        return left

    def both(self):
        left = self.negated()
        while self.take("and"):
            left = self.apply(lambda a, b: a and b, left, self.negated())
        return left

    def negated(self):
        return self.apply(lambda a: not a, self.negated()) if self.take("not") else self.compared()

    def compared(self):
        left = self.joined()
        while sign := self.take("==", "!="):
            left = self.apply((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), left, self.joined())
        return left

    def joined(self):
        left = self.filtered()
        while self.take("~"):
            left = self.apply(lambda a, b: _shown(a) + _shown(b), left, self.filtered())
        return left

    def filtered(self):
        value = self.single()
        while self.take("|"):
            kind, name = self.tokens.pop(0)
            if kind != "name" or name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = self.apply(self.filters[name], value)
        return value

    def single(self):
        kind, token = self.tokens.pop(0)
        if kind == "text":
            return Const(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        if kind == "number":
            return Const(int(token))
        if kind == "name" and token in _WORDS:
            return Const(_WORDS[token])
        if kind == "name":
            path = [token]
            while self.take("."):
                kind, token = self.tokens.pop(0)
                if kind != "name":
                    raise TemplateError("expected a name after '.'")
                path.append(token)
            return Name(tuple(path))
        if token == "(":
            value = self.either()
            if not self.take(")"):
                raise TemplateError("missing ')'")
            return value
        raise TemplateError(f"did not expect {token or 'the end'!r}")


def parse(source: str, filters: Mapping[str, Callable]) -> tuple:
    """The template's syntax tree, with constant parts worked out and neighbours merged."""
    pieces, at = [], 0
    for m in _PIECES.finditer(source):
        pieces += [("text", source[at:m.start()]), ("print", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    pieces = [p for p in [*pieces, ("text", source[at:])] if p != ("text", "")]

    def block(*ends: str) -> tuple[tuple, str]:
        body = []
        while pieces:
            kind, content = pieces.pop(0)
            if kind == "text":
                node = Print(Const(content))
            elif kind == "print":
                node = Print(_Expression(content, filters).parse())
            else:
                word, _, rest = content.partition(" ")
                if word in ends:
                    return _merged(body), content
                node = tag(word, rest)
            body += node if isinstance(node, tuple) else [node]
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return _merged(body), ""

    def tag(word: str, rest: str):
        if word == "if":
            test = _Expression(rest, filters).parse()
            yes, end = block("elif", "else", "endif")
            no = ()
            if end.startswith("elif"):
                no = tag("if", end[4:])
                no = no if isinstance(no, tuple) else (no,)
            elif end == "else":
                no, _ = block("endif")
            return (yes if test.value else no) if isinstance(test, Const) else If(test, yes, no)
        if word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*)\s+in\s+(.+)", rest.strip(), re.S)):
            return For(m[1], _Expression(m[2], filters).parse(), block("endfor")[0])
        if word == "generation":
            return Generation(block("endgeneration")[0])
        raise TemplateError(f"unknown tag {word!r}")

    return block()[0]


def _merged(body: list) -> tuple:
    out: list = []
    for node in body:
        if isinstance(node, Print) and isinstance(node.value, Const):
            node = Print(Const(_shown(node.value.value)))
            if out and isinstance(out[-1], Print) and isinstance(out[-1].value, Const):
                node = Print(Const(out.pop().value.value + node.value.value))
        out.append(node)
    return tuple(out)


class _Output:
    """Text written so far, and which parts of it a model should write."""

    def __init__(self):
        self.parts, self.length, self.spans, self.depth = [], 0, [], 0

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _value(node) -> Callable:
    if isinstance(node, Const):
        return lambda scope, value=node.value: value
    if isinstance(node, Name):
        first, rest = node.path[0], node.path[1:]

        def look_up(scope):
            value = scope.get(first)
            for key in rest:
                value = value.get(key) if isinstance(value, dict) else None
            return value
        return look_up
    parts, function = [_value(p) for p in node.parts], node.function
    return lambda scope: function(*[p(scope) for p in parts])


def _writer(body: tuple) -> Callable:
    steps = [_step(node) for node in body]

    def run(scope, out):
        for step in steps:
            step(scope, out)
    return run


def _step(node) -> Callable:
    if isinstance(node, Print):
        if isinstance(node.value, Const):
            return lambda scope, out, text=node.value.value: out.write(text)
        value = _value(node.value)
        return lambda scope, out: out.write(_shown(value(scope)))
    if isinstance(node, If):
        test, yes, no = _value(node.test), _writer(node.yes), _writer(node.no)
        return lambda scope, out: (yes if test(scope) else no)(scope, out)
    body = _writer(node.body)
    if isinstance(node, Generation):
        def generation(scope, out):
            start, out.depth = out.length, out.depth + 1
            body(scope, out)
            out.depth -= 1
            if not out.depth and out.length > start:
                out.spans.append((start, out.length))
        return generation
    items, name = _value(node.items), node.name

    def loop(scope, out):
        values = items(scope)
        values = values if isinstance(values, (list, tuple)) else []
        for i, value in enumerate(values):
            state = {"first": i == 0, "last": i == len(values) - 1, "index": i + 1}
            body({**scope, name: value, "loop": state}, out)
    return loop


FILTERS: dict[str, Callable] = {
    "trim": lambda v: _shown(v).strip(), "upper": lambda v: _shown(v).upper(), "lower": lambda v: _shown(v).lower()}


def compile_template(source: str, filters: Mapping[str, Callable] | None = None) -> Callable:
    """A function from variables to (text, spans): what to read, and which parts to learn.

    Spans are in code points, end exclusive. Unknown names print as nothing.
    """
    run = _writer(parse(source, {**FILTERS, **(filters or {})}))

    def render(**variables) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        run(variables, out)
        return "".join(out.parts), out.spans
    return render
