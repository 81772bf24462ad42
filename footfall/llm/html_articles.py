"""Select the wrapper slots that contain the article.

The wrapper identifies the site's template text and records the average amount of prose and link text in
each slot. Markup heuristics cover the cases where these statistics are not enough: ads and comments vary
between pages just as the article does, and a host may have only one page.
"""

from __future__ import annotations

from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field
from math import inf

from footfall.llm.html_tokens import HEADING_TAGS, TEXT_TOKEN
from footfall.llm.nesting import run_trampolined
from footfall.llm.wrappers import MAX_TEXT_SAMPLES, SlotStats, Term

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot footer gdpr"
    " hidden login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo"
    " recommended related replies reply respond search share sharing side sidebar signup skip social sponsor sponsored"
    " subscribe toolbar topbar trending widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Layout elements, as opposed to content elements such as paragraphs, lists and quotations.
_CONTAINER_TAGS = frozenset("article center div form main section table td tr".split())

_ARTICLE_HINT_BONUS = 4
_BYLINE_CHARS = 40


@dataclass
class _ContentNode:
    """A term with its non-template blocks and its average prose and link character counts.

    Only leaf nodes populate ``blocks``. ``size`` is the subtree's block count and ``first`` is its lowest block index.
    """

    tag: str
    hints: frozenset[str]
    repeated: bool
    children: list[_ContentNode] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)
    size: int = 0
    first: float = inf
    headline: bool = False
    prose: float = 0
    links: float = 0
    flowing: bool = False
    marked: bool = False

    @property
    def is_article(self) -> bool:
        return self.tag == "article" or self.hints == {"article"}

    @property
    def is_landmark(self) -> bool:
        return self.is_article or self.tag == "main"

    @property
    def score(self) -> float:
        return (self.prose + 1) * _ARTICLE_HINT_BONUS ** (
            self.marked + bool(self.headline and (self.flowing or self.marked))
        )

    def holding(self, children: list[_ContentNode]) -> _ContentNode:
        size = sum(child.size for child in children)
        first_block = min((child.first for child in children), default=inf)
        if self.tag == "h1":
            return _ContentNode(
                self.tag,
                self.hints,
                self.repeated,
                [],
                _collect_blocks(children),
                size,
                first_block,
                headline=size > 0,
            )
        return _ContentNode(
            self.tag,
            self.hints,
            self.repeated,
            children,
            size=size,
            first=first_block,
            headline=any(child.headline for child in children),
            prose=sum(child.prose for child in children),
            links=sum(child.links for child in children),
            flowing=any(child.flowing for child in children),
            marked=self.is_landmark or any(child.marked for child in children),
        )


def select_article_blocks(
    page: Term, slot_stats: list[SlotStats], hashes: list[int]
) -> list[int]:
    """Return the article's block indices, given the statistics for each slot of ``page`` and each block's hash."""
    (root,) = run_trampolined(
        _score_term(page, iter(slot_stats), hashes, parent="", in_article=False)
    )
    node, intro_blocks = (
        run_trampolined(_remove_boilerplate(root, root.prose, in_article=False)),
        [],
    )
    while not node.is_article and (main_child := _find_main_child(node)):
        siblings = [child for child in node.children if child is not main_child]
        preceding_blocks = [
            block for block in _collect_blocks(siblings) if block < main_child.first
        ]
        if main_child.headline:
            intro_blocks = []
        else:
            intro_blocks += (
                preceding_blocks
                if intro_blocks
                else _get_blocks_from_title(siblings, preceding_blocks)
            )
        node = main_child
    return sorted(intro_blocks + _collect_blocks([node]))


def _iter_leaves(nodes: Iterable[_ContentNode]) -> Iterator[_ContentNode]:
    stack = list(nodes)
    while stack:
        node = stack.pop()
        stack += node.children
        if node.blocks:
            yield node


def _collect_blocks(nodes: Iterable[_ContentNode]) -> list[int]:
    return [block for leaf in _iter_leaves(nodes) for block in leaf.blocks]


def _get_blocks_from_title(nodes: list[_ContentNode], blocks: list[int]) -> list[int]:
    """Return the given ``blocks`` of ``nodes`` from their last title onward, such as a headline and its lead."""
    titles = [leaf for leaf in _iter_leaves(nodes) if leaf.headline] or [
        node for node in nodes if node.tag in HEADING_TAGS
    ]
    title_block = max(set(_collect_blocks(titles)).intersection(blocks), default=inf)
    return [block for block in blocks if block >= title_block]


def _score_term(
    term: Term,
    slot_stats: Iterator[SlotStats],
    hashes: list[int],
    parent: str,
    in_article: bool,
) -> Generator:
    """Convert ``term`` to a list with one scored node, or flatten a group into its children's nodes."""
    if term.name == TEXT_TOKEN:
        stats = next(slot_stats)
        # Different articles can share a line by coincidence, and can reuse subheadings deliberately.
        has_enough_samples = len(stats.witnesses) >= (
            MAX_TEXT_SAMPLES if in_article else 2
        )
        template_hashes = (
            set(stats.constants)
            if has_enough_samples and not (in_article and parent in HEADING_TAGS)
            else ()
        )
        blocks = [block for block in term.slot if hashes[block] not in template_hashes]
        weight = len(blocks) / len(term.slot) / stats.pages
        prose_chars = (stats.chars - stats.link_chars) * weight
        link_chars = stats.link_chars * weight
        is_multi_block = bool(blocks) and stats.blocks > stats.pages
        first_block = min(blocks, default=inf)
        return [
            _ContentNode(
                TEXT_TOKEN,
                frozenset(),
                term.repeated,
                [],
                blocks,
                len(blocks),
                first_block,
                False,
                prose_chars,
                link_chars,
                is_multi_block,
            )
        ]
    nodes = []
    if term.is_group:
        for child in term.children:
            nodes += yield _score_term(child, slot_stats, hashes, parent, in_article)
        return nodes
    tag, *hints = term.name.partition(">")[0].split(".")
    element = _ContentNode(tag, frozenset(hints), term.repeated)
    child_in_article = in_article or element.is_article
    for child in term.children:
        nodes += yield _score_term(child, slot_stats, hashes, tag, child_in_article)
    return [element.holding(nodes)]


def _remove_boilerplate(
    node: _ContentNode, page_prose_chars: float, in_article: bool
) -> Generator:
    child_in_article = in_article or node.is_article
    content_nodes = []
    for child in node.children:
        if not _is_boilerplate(child, page_prose_chars, child_in_article):
            cleaned = (
                (yield _remove_boilerplate(child, page_prose_chars, child_in_article))
                if child.children
                else child
            )
            if cleaned.size and not _is_menu(cleaned, child_in_article):
                content_nodes.append(cleaned)
    return node.holding(content_nodes)


def _is_boilerplate(
    node: _ContentNode, page_prose_chars: float, in_article: bool
) -> bool:
    # The article itself may be nested in a form or in an element with a class like "with-sidebar".
    if (
        node.tag == "main"
        or node.headline
        and (node.marked or node.flowing and 2 * node.prose > page_prose_chars)
    ):
        return False
    if node.tag in _BOILERPLATE_TAGS or node.hints & _BOILERPLATE_WORDS:
        return True
    if in_article:
        return node.tag == "article"
    if node.tag == "header" or "header" in node.hints:
        return not node.hints & _ARTICLE_WORDS
    return _is_byline_record(node)


def _is_byline_record(node: _ContentNode) -> bool:
    """Return whether ``node`` is a repeated element starting with a short line, like unlabelled comments and teasers."""
    if (
        not (
            node.repeated
            and node.tag in ("article", "div", "li")
            and len(node.children) > 1
        )
        or node.headline
    ):
        return False
    first_child = node.children[0]
    return (
        first_child.tag not in HEADING_TAGS
        and first_child.tag != TEXT_TOKEN
        and first_child.prose < _BYLINE_CHARS * first_child.size
    )


def _is_menu(node: _ContentNode, in_article: bool) -> bool:
    if node.headline or node.marked:
        return False
    if in_article:
        return (
            node.tag in ("div", "ul") and node.size > 1 and node.links > 9 * node.prose
        )
    return (
        node.tag in _CONTAINER_TAGS or node.tag in ("ol", "p", "ul")
    ) and node.links > 2 * node.prose


def _find_main_child(node: _ContentNode) -> _ContentNode | None:
    """Return the child container that holds the article, or None if the article spans ``node`` itself."""
    containers = [
        child for child in node.children if child.tag in _CONTAINER_TAGS or child.marked
    ]
    best = max(
        containers,
        key=lambda child: (bool(child.marked and child.headline), child.score),
        default=None,
    )
    if best is None or best.marked and best.headline:
        return best
    sibling_prose_chars = node.prose - best.prose
    if best.marked or best.headline:
        return best if best.score > sibling_prose_chars else None
    has_paragraphs = any(
        child.tag == "p" and (child.flowing or node.headline) for child in node.children
    )
    return (
        best
        if best.prose > 2 * sibling_prose_chars
        and not (best.repeated or has_paragraphs)
        else None
    )
