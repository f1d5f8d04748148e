"""A small template language for chat formats, compiled to Python closures.

    {{ expression }}                       put a value
    {% for x in expression %}..{% endfor %}
    {% if a %}..{% elif b %}..{% else %}..{% endif %}
    {% generation %}..{% endgeneration %}  mark text that a model should learn

Expressions have names, fields (``turn.role``), strings, numbers, ``==``,
``!=``, ``not``, ``and``, ``or``, ``~`` (join) and filters (``text | guard``).
In a loop, ``loop.first`` and ``loop.last`` are known. Templates are sandboxed:
they read only the values given to them, and fields only of dictionaries.
Constant parts are worked out when a template is compiled. Names and fields
that don't exist, and nulls, count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any

Scope = dict[str, Any]
Filters = Mapping[str, Callable[[Any], Any]]

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_WORDS = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|~()]))""")


class TemplateError(ValueError):
    """The template doesn't follow the language."""


class Rendering:
    """Text under construction, and the ranges marked for generation."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.marks: list[tuple[int, int]] = []

    def put(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class _Expression:
    """Recursive descent over the words of one expression, to a syntax tree."""

    def __init__(self, source: str):
        self.words: list[tuple[str, str]] = []
        at = 0
        source = source.strip()
        while at < len(source):
            found = _WORDS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            kind = ("string", "number", "name", "sign")[found.lastindex - 1]
            self.words.append((kind, found[found.lastindex]))
            at = found.end()
        self.words.append(("end", ""))

    def take(self, *texts: str) -> str | None:
        kind, text = self.words[0]
        if kind in ("name", "sign") and text in texts:
            self.words.pop(0)
            return text
        return None

    def whole(self) -> tuple:
        tree = self.either()
        if self.words[0][0] != "end":
            raise TemplateError(f"{self.words[0][1]!r} isn't expected here")
        return tree

    def _chain(self, below: Callable[[], tuple], *signs: str) -> tuple:
        tree = below()
        while sign := self.take(*signs):
            tree = (sign, tree, below())
        return tree

    def either(self) -> tuple:
        return self._chain(self.both, "or")

    def both(self) -> tuple:
        return self._chain(self.negated, "and")

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self._chain(self.joined, "==", "!=")

    def joined(self) -> tuple:
        return self._chain(self.value, "~")

    def value(self) -> tuple:
        kind, text = self.words.pop(0)
        if kind == "string":
            tree = ("constant", text[1:-1])
        elif kind == "number":
            tree = ("constant", int(text))
        elif kind == "name":
            tree = ("name", text)
        elif text == "(":
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
        else:
            raise TemplateError(f"{text!r} isn't expected here")
        while sign := self.take(".", "|"):
            kind, name = self.words.pop(0)
            if kind != "name":
                raise TemplateError(f"a name must follow {sign!r}")
            tree = ("field" if sign == "." else "filter", tree, name)
        return tree


_TWO = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "~": lambda a, b: f"{a}{b}",
}


def _field(value: Any, name: str) -> Any:
    found = value.get(name) if isinstance(value, dict) else None
    return "" if found is None else found


def _evaluator(tree: tuple, filters: Filters) -> tuple[Callable[[Scope], Any], bool]:
    """A closure for the tree, and whether its value is the same everywhere."""
    kind = tree[0]
    if kind == "constant":
        return (lambda scope, value=tree[1]: value), True
    if kind == "name":
        return (lambda scope, name=tree[1]: _field(scope, name)), False
    inner, fixed = _evaluator(tree[1], filters)
    if kind == "field":
        found = lambda scope, name=tree[2]: _field(inner(scope), name)
    elif kind == "filter":
        if tree[2] not in filters:
            raise TemplateError(f"there is no filter {tree[2]!r}")
        found = lambda scope, change=filters[tree[2]]: change(inner(scope))
    elif kind == "not":
        found = lambda scope: not inner(scope)
    else:
        other, also = _evaluator(tree[2], filters)
        found = lambda scope, act=_TWO[kind]: act(inner(scope), other(scope))
        fixed = fixed and also
    if fixed:
        value = found({})
        return (lambda scope: value), True
    return found, False


Step = Callable[[Scope, Rendering], None]


class _Blocks:
    def __init__(self, source: str, filters: Filters):
        self.parts = [p for p in _PARTS.split(source) if p]
        self.filters = filters

    def until(self, *ends: str) -> tuple[list[Step], str]:
        """The steps up to one of the closing tags, and that tag's text."""
        steps: list[Step] = []
        fixed: list[str] = []

        def flush() -> None:
            if fixed:
                steps.append(lambda scope, out, text="".join(fixed): out.put(text))
                fixed.clear()

        while self.parts:
            part = self.parts.pop(0)
            if part.startswith("{{"):
                value, same = _evaluator(_Expression(part[2:-2]).whole(), self.filters)
                if same:
                    fixed.append(str(value({})))
                else:
                    flush()
                    steps.append(lambda scope, out, value=value: out.put(str(value(scope))))
            elif part.startswith("{%"):
                tag, _, rest = part[2:-2].strip().partition(" ")
                if tag in ends:
                    flush()
                    return steps, f"{tag} {rest}"
                flush()
                steps += self._block(tag, rest)
            else:
                fixed.append(part)
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        flush()
        return steps, ""

    def _block(self, tag: str, rest: str) -> list[Step]:
        if tag == "for":
            name, word, source = (*rest.split(None, 2), "", "")[:3]
            if word != "in":
                raise TemplateError("a loop reads: for NAME in EXPRESSION")
            return [_loop(name, _evaluator(_Expression(source).whole(), self.filters)[0], self.until("endfor")[0])]
        if tag == "generation":
            return [_mark(self.until("endgeneration")[0])]
        if tag == "if":
            branches, closing = [], f"elif {rest}"
            while not closing.startswith("endif"):
                word, _, condition = closing.partition(" ")
                test = _evaluator(_Expression(condition).whole(), self.filters) if word == "elif" else (lambda scope: True, True)
                body, closing = self.until(*(("elif", "else", "endif") if word == "elif" else ("endif",)))
                if not test[1] or test[0]({}):
                    branches.append((test[0], body))
                if test[1] and test[0]({}) and word == "elif":
                    while not closing.startswith("endif"):
                        closing = self.until("elif", "else", "endif")[1]
            return [_choice(branches)]
        raise TemplateError(f"{tag!r} isn't expected here")


def _loop(name: str, source: Callable[[Scope], Any], body: list[Step]) -> Step:
    def run(scope: Scope, out: Rendering) -> None:
        items = source(scope) or []
        for k, item in enumerate(items):
            inner = {**scope, name: item, "loop": {"first": k == 0, "last": k == len(items) - 1}}
            for step in body:
                step(inner, out)

    return run


def _mark(body: list[Step]) -> Step:
    def run(scope: Scope, out: Rendering) -> None:
        start = out.length
        for step in body:
            step(scope, out)
        out.marks.append((start, out.length))

    return run


def _choice(branches: list[tuple[Callable[[Scope], Any], list[Step]]]) -> Step:
    def run(scope: Scope, out: Rendering) -> None:
        for test, body in branches:
            if test(scope):
                for step in body:
                    step(scope, out)
                return

    return run


def compile_template(source: str, filters: Filters | None = None) -> Callable[[Scope], tuple[str, list[tuple[int, int]]]]:
    """A function from named values to the text and its generation ranges."""
    steps, _ = _Blocks(source, filters or {}).until()

    def render(values: Scope) -> tuple[str, list[tuple[int, int]]]:
        out = Rendering()
        for step in steps:
            step(values, out)
        return "".join(out.parts), out.marks

    return render
