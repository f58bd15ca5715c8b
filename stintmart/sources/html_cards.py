"""Table functions over a table of HTML pages: repeated cards to rows.

``extract_cards`` turns each page into one row per card element, with each
field the trimmed text of the first element inside the card that matches its
selector (NULL when none matches). ``extract_page_text`` gives one row per page
with the text of the first match of each selector, e.g. a pager.

Parsing runs on executors through ``mapInArrow`` with the standard library's
``html.parser``: pages are spread over tasks like any other rows and cross the
JVM boundary in Arrow batches. Supported selectors are the three forms the
listings need: one class (``.a``), several classes on one element (``.a.b``)
and descendants (``.a.b .c``). The tree builder tolerates unclosed and void
tags and pages cut short, which crawled pages often are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Executors receive these functions by value, so the package need not be
# installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pages whose text is held as Python strings at a time, and rows gathered before they are handed back.
PAGES_AT_ONCE = 64
ROWS_AT_ONCE = 1000

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Opening one of these closes an open paragraph, as browsers do.
BLOCK_TAGS = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)


class Node:
    __slots__ = ("tag", "classes", "children", "parent")

    def __init__(self, tag: str, classes: frozenset, parent: "Node | None"):
        self.tag = tag
        self.classes = classes
        self.children: list = []
        self.parent = parent

    def text(self, between: str = "") -> str:
        """All text below this node; ``between`` is put between neighbouring pieces."""
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return between.join(parts)

    def iter_elements(self):
        """Descendant elements in document order (pre-order), the node itself first."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", frozenset(), None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and self.stack[-1].tag == "p":
            self.stack.pop()
        if tag == "li" and self.stack[-1].tag == "li":
            self.stack.pop()
        classes = frozenset()
        for name, value in attrs:
            if name == "class" and value:
                classes = frozenset(value.split())
        node = Node(tag, classes, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str | None) -> Node:
    builder = TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def read_trees(batch: pa.RecordBatch, html_col: str) -> Iterator[tuple[dict, Node]]:
    """The row and the parsed page of each row of a batch, a few pages at a time.

    A tree is taken apart once it was used: its nodes refer to each other, so
    the memory of many pages would otherwise pile up until Python looks for
    such rings.
    """
    for start in range(0, batch.num_rows, PAGES_AT_ONCE):
        for row in batch.slice(start, PAGES_AT_ONCE).to_pylist():
            root = parse_html(row.pop(html_col))
            yield row, root
            for node in list(root.iter_elements()):
                node.parent = None


def written_out(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most ``ROWS_AT_ONCE``."""
    rows = iter(rows)
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_pylist(some, schema=schema)


def parse_selector(selector: str) -> list[frozenset]:
    """``.a.b .c`` to ``[{a, b}, {c}]``: one class set per compound, outermost first."""
    steps = []
    for compound in selector.split():
        classes = frozenset(p for p in compound.split(".") if p)
        if not classes or not compound.startswith("."):
            raise ValueError(f"unsupported selector: {selector!r}")
        steps.append(classes)
    return steps


def _matches(node: Node, steps: list[frozenset], scope: Node) -> bool:
    if not steps[-1] <= node.classes:
        return False
    want = len(steps) - 2
    current = node.parent
    while want >= 0 and current is not None:
        if steps[want] <= current.classes:
            want -= 1
        if current is scope:
            break
        current = current.parent
    return want < 0


def select_all(scope: Node, steps: list[frozenset]) -> list[Node]:
    return [n for n in scope.iter_elements() if n is not scope and _matches(n, steps, scope)]


def select_first(scope: Node, steps: list[frozenset]) -> Node | None:
    for node in scope.iter_elements():
        if node is not scope and _matches(node, steps, scope):
            return node
    return None


def first_text(scope: Node, steps: list[frozenset], between: str = "") -> str | None:
    """Trimmed text of the first match (no-break spaces count as whitespace), else None."""
    node = select_first(scope, steps)
    return None if node is None else node.text(between).strip()


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def extract_cards(pages: DataFrame, card: str, fields: dict[str, str], keep: list[str],
                  html_col: str = "html") -> DataFrame:
    """One row per card of each page: the ``keep`` columns, ``card_no`` (0-based) and the fields."""
    card_steps = parse_selector(card)
    field_steps = [(name, parse_selector(sel)) for name, sel in fields.items()]
    src = pages.select(*keep, html_col)
    out_schema = T.StructType(
        [src.schema[k] for k in keep]
        + [T.StructField("card_no", T.IntegerType())]
        + [T.StructField(name, T.StringType()) for name in fields]
    )
    arrow_schema = _arrow_schema(out_schema)

    def cards(batch):
        for row, root in read_trees(batch, html_col):
            for n, node in enumerate(select_all(root, card_steps)):
                yield row | {"card_no": n} | {name: first_text(node, steps) for name, steps in field_steps}

    def run(batches):
        for batch in batches:
            yield from written_out(cards(batch), arrow_schema)

    return src.mapInArrow(run, out_schema)


def extract_page_text(pages: DataFrame, fields: dict[str, str], keep: list[str],
                      html_col: str = "html", between: str = "") -> DataFrame:
    """One row per page: the ``keep`` columns and the trimmed text of each selector's first match.

    ``between`` keeps the text of neighbouring elements apart.
    """
    field_steps = [(name, parse_selector(sel)) for name, sel in fields.items()]
    src = pages.select(*keep, html_col)
    out_schema = T.StructType(
        [src.schema[k] for k in keep] + [T.StructField(name, T.StringType()) for name in fields]
    )
    arrow_schema = _arrow_schema(out_schema)

    def texts(batch):
        for row, root in read_trees(batch, html_col):
            yield row | {name: first_text(root, steps, between) for name, steps in field_steps}

    def run(batches):
        for batch in batches:
            yield from written_out(texts(batch), arrow_schema)

    return src.mapInArrow(run, out_schema)
