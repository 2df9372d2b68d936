"""Parse an HTML page into text blocks and containers, and score the containers as main content.

The parser tolerates the malformed markup found in web crawls and runs in linear time.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements that can contain an article, other block-level elements, and void elements.
_CONTAINER_TAGS = set(
    "article aside div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote br caption center dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hgroup hr li menu ol p pre summary table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = dict(
    li="li", dd="dd dt", dt="dd dt", td="td th", th="td th", tr="td th tr"
)

# Tags and class/id/role keywords that indicate boilerplate.
_HEADER_WORDS = {"banner", "header", "logo", "masthead"}
_ADVERT_WORDS = set(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_ASIDE_WORDS = _ADVERT_WORDS | set(
    "aside comment comments commentlist complementary discussion disqus recommended related "
    "replies reply respond responses teaser".split()
)
_BOILERPLATE_WORDS = (
    _HEADER_WORDS
    | _ASIDE_WORDS
    | set(
        "alert alertdialog breadcrumb breadcrumbs consent contentinfo cookie cookies copyright dialog "
        "foot footer gdpr menu menubar modal nav navbar navigation newsletter notice pager pagination "
        "popup search share sharing side sidebar signup social subscribe toolbar topbar widget".split()
    )
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header iframe label menu nav noscript object "
    "select svg template video".split()
)

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
    r"|<(script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|([^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PAGE_MODIFIER_CLASS = re.compile(r"(?:\b|_)(?:has|with|no|tag|category)[-_]\S*")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d\w*|\d{3,}")

# A container inherits most of its best child's score and a small fraction of the others'.
_BEST_CHILD, _OTHER_CHILDREN = 0.9, 0.15
_TAG_BOOSTS = {"article": 2.0, "main": 1.5}
_TITLE_BOOST = 1.3
_LANDMARK_CHARS = 100


@dataclass(eq=False, slots=True)
class Node:
    """A container element, or any other element flagged as boilerplate.

    Attributes:
        step: Path segment made of the tag and first class or id, with serial numbers masked.
        path: Hash of the path segments from the root to this node.
        marks: Keywords that flag the node as boilerplate.
        chars, link_chars, links, holds: Non-link character count, link character count, link count
            and main-content tags, each aggregated over the subtree.
    """

    parent: Node | None
    tag: str = "body"
    classes: str = ""
    step: str = "body"
    path: int = 0
    marks: frozenset[str] = frozenset()
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    holds: set[str] = field(default_factory=set)
    score: float = 0.0

    def spelled_path(self) -> str:
        """Return the human-readable path from the root to this node."""
        segments, node = [], self
        while node:
            segments.append(node.step)
            node = node.parent
        return ">".join(reversed(segments))


class _OpenElement(NamedTuple):
    """A parser stack entry: the tag, the node that owns its text, and its enclosing block's depth."""

    tag: str
    node: Node
    block_depth: int


class Page:
    """A parsed HTML page with its text blocks and scored containers."""

    def __init__(self, markup: str) -> None:
        self._nodes = [Node(None)]
        self._blocks: list[tuple[Node, str, bool]] = []
        self._open = [_OpenElement("", self._nodes[0], 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        for _, closing_slash, tag, attributes, text in _TOKEN.findall(markup):
            if text:
                self._add_text(text)
            elif (tag := tag.lower()) in ("", "html", "head", "body"):
                continue
            elif closing_slash:
                self._end(tag)
            else:
                self._start(tag, attributes)
        self._end_block()
        self._candidates = self._score()

    def best(self) -> Node:
        """Return the highest-scoring container, breaking ties by document order."""
        return max(self._candidates, key=lambda node: node.score)

    def containers(self, paths: Iterable[int]) -> list[Node]:
        """Return the best container on the first matching path, falling back to the best overall.

        Containers with the same path and classes are included as parts of the same article.
        """
        candidate_paths = {node.path for node in self._candidates}
        path = next(
            (path for path in paths if path in candidate_paths), self.best().path
        )
        matching_nodes = [node for node in self._candidates if node.path == path]
        best_node = max(matching_nodes, key=lambda node: node.score)
        return [
            node
            for node in matching_nodes
            if _node_signature(node) == _node_signature(best_node)
        ]

    def text(self, containers: Sequence[Node]) -> str:
        """Return the text of the containers, one block per line, excluding boilerplate.

        For a header nested inside an article, only the title is kept.
        """
        content_nodes = set(containers)
        header_nodes = set()
        for node in self._nodes:
            if node.parent in content_nodes and not node.marks:
                content_nodes.add(node)
            elif node.marks <= _HEADER_WORDS and containers[0].parent:
                if node.parent in content_nodes or node.parent in header_nodes:
                    header_nodes.add(node)
        return "\n".join(
            text
            for node, text, is_title in self._blocks
            if node in content_nodes or is_title and node in header_nodes
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._depths["p"]:
                self._close(self._depths["p"][-1])
            for sibling in _IMPLIED_END_TAGS.get(tag, "").split():
                if self._open[depth := self._open[-1].block_depth].tag == sibling:
                    self._close(depth)
        elif tag == "a":
            self._end("a")
            if "href" not in attributes.lower():
                return
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        _, parent, block_depth = self._open[-1]
        parent.links += tag == "a"
        if node := _build_node(parent, tag, attributes):
            self._nodes.append(node)
        depth = len(self._open)
        self._depths[tag].append(depth)
        self._open.append(
            _OpenElement(
                tag, node or parent, depth if tag in _BLOCK_TAGS else block_depth
            )
        )

    def _end(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _BOILERPLATE_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close(depths[-1])

    def _close(self, depth: int) -> None:
        if depth <= self._open[-1].block_depth:
            self._end_block()
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _add_text(self, text: str) -> None:
        _, node, block_depth = self._open[-1]
        if node is self._open[block_depth].node:
            self._pieces.append(_unescape_html(text))
            if self._depths["a"]:
                node.link_chars += len(text.strip())
            else:
                node.chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node = self._open[self._open[-1].block_depth].node
            is_title = bool(self._depths["h1"])
            self._blocks.append((node, text, is_title))
            if is_title:
                node.holds.add("h1")
        self._pieces.clear()

    def _score(self) -> list[Node]:
        """Score nodes bottom-up and return the containers outside boilerplate subtrees."""
        page_chars = sum(node.chars for node in self._nodes)
        direct_chars = {node: node.chars for node in self._nodes}
        child_scores: dict[Node, dict] = defaultdict(lambda: defaultdict(float))
        nodes_with_title = {node for node in self._nodes if "h1" in node.holds}
        for node in reversed(self._nodes):
            if node.marks and _is_article_wrapper(node, page_chars):
                node.marks = frozenset()
            elif (
                node.tag == "div"
                and node.links >= 3
                and node.link_chars > 4 * node.chars
            ):
                node.marks |= {"menu"}
            scores = child_scores[node].values()
            max_score = max(scores, default=0)
            base_score = (
                direct_chars[node]
                + _BEST_CHILD * max_score
                + _OTHER_CHILDREN * (sum(scores) - max_score)
            )
            node.score = (
                base_score + _LANDMARK_CHARS * (node.tag in _TAG_BOOSTS)
            ) * _TAG_BOOSTS.get(node.tag, 1)
            if parent := node.parent:
                node.score *= _TITLE_BOOST if node in nodes_with_title else 1
                parent.chars += node.chars
                parent.link_chars += node.link_chars
                parent.links += 0 if node.marks else node.links
                parent.holds |= node.holds
                if not node.marks:
                    child_scores[parent][_node_signature(node)] += base_score
                    nodes_with_title.update(
                        [parent] if node in nodes_with_title else []
                    )
        content_nodes = {self._nodes[0]}
        for node in self._nodes:
            if node.parent in content_nodes and not node.marks:
                content_nodes.add(node)
        return [node for node in self._nodes if node in content_nodes]


def stable_hash(text: str) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int parsing limit.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", text))


def _node_signature(node: Node) -> object:
    """Return the key that groups parts of one article. Plain containers get a unique key."""
    return (node.tag, node.classes) if node.classes or node.tag == "section" else node


def _build_node(parent: Node, tag: str, attribute_text: str) -> Node | None:
    if (
        not attribute_text
        and tag not in _CONTAINER_TAGS
        and tag not in _BOILERPLATE_TAGS
    ):
        return None
    matches = _ATTRIBUTE.findall(attribute_text)
    attributes = {name.lower(): "".join(values) for name, *values in matches}
    markers = _get_boilerplate_markers(tag, attributes)
    if not markers and tag not in _CONTAINER_TAGS:
        return None
    classes = attributes.get("class", "").split()
    name = (
        f".{classes[0]}"
        if classes
        else f"#{attributes['id']}" if "id" in attributes else ""
    )
    segment = tag + _SERIAL_NUMBER.sub("*", name)
    if attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody":
        tag = "main"
    path = stable_hash(f"{parent.path}>{segment}")
    return Node(
        parent,
        tag,
        " ".join(classes),
        segment,
        path,
        markers,
        holds={tag} & _TAG_BOOSTS.keys(),
    )


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    words = map(str.lower, _NAME_WORD.findall(_PAGE_MODIFIER_CLASS.sub("", names)))
    # Heading ids usually repeat the heading text, and inline classes are mostly just styling.
    is_non_heading_block = tag in _BLOCK_TAGS and not tag[-1].isdigit()
    markers |= (
        _BOILERPLATE_WORDS if is_non_heading_block else _ADVERT_WORDS
    ).intersection(words)
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
        markers.add("hidden")
    return frozenset(markers)


def _is_article_wrapper(node: Node, page_chars: int) -> bool:
    """Return whether a node flagged as boilerplate wraps the article, e.g. a page-wide form."""
    if node.tag in _TAG_BOOSTS and "h1" in node.holds and "hidden" not in node.marks:
        return True
    content_tags = {"main", "article", "h1"}
    if node.marks & _HEADER_WORDS:
        content_tags.remove("h1")
    if node.marks & _ASIDE_WORDS:
        content_tags.remove("article")
    return 2 * node.chars > page_chars and bool(node.holds & content_tags)
