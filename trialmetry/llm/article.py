"""Selects the wrapper slots that contain the article text.

Each term is scored over all of its matches on the site, using text length, link density and
variation across pages. The element with the most direct prose is the core of the article. The
selection is then expanded to include the title, and nested boilerplate is removed.
"""

import re
from collections import Counter
from dataclasses import dataclass

from trialmetry.llm.markup import HEADING_TAGS, LAYOUT_TAGS, TEXT, Node
from trialmetry.llm.wrappers import Term

# Tags, and words in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "menu", "dialog"}
BOILERPLATE_WORDS = set(
    """ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus
    foot footer gdpr header hidden login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond search share sharing side
    sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget""".split()
)
# Words that indicate an article, or content in general.
ARTICLE_WORDS = {"article", "entry", "main", "post", "story"}
CONTENT_WORDS = ARTICLE_WORDS | {"body", "content", "text"}

MAX_LINK_DENSITY = 0.6
# A slot is template text if its distinct-text ratio, relative to the article's, is below this.
MIN_DISTINCT_RATIO = 0.4
# Outside an <article>, so is a paragraph on this fraction of pages, given at least this many pages.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.9, 8
# Maximum average length, in characters, of a comment's author or date.
BYLINE_CHARS = 40

_TABLE_PARTS = {"tbody", "tr", "td"}


@dataclass(slots=True)
class ContentStats:
    """Text statistics aggregated over all matches of a term, excluding nested boilerplate.

    ``distinct`` is the character count after deduplicating each slot's texts. ``own`` is the part
    of that count outside links and nested layout containers. ``is_box`` flags a layout container
    and ``is_furniture`` flags boilerplate.
    """

    is_box: bool
    is_furniture: bool
    recurs: bool
    chars: int = 0
    linked: int = 0
    distinct: int = 0
    own: float = 0
    n_slots: int = 0
    has_title: bool = False
    has_byline: bool = False

    @property
    def is_comment(self) -> bool:
        """Whether this is a comment or teaser: a repeated container with a byline and more text."""
        return self.is_box and self.recurs and self.has_byline and self.n_slots > 1

    @property
    def is_links(self) -> bool:
        """Whether the link density exceeds ``MAX_LINK_DENSITY``."""
        return self.linked > MAX_LINK_DENSITY * self.chars


def _tokenize_names(term: Term) -> set[str]:
    return {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", term.names)}


def _find_layout_containers(terms: list[Term]) -> set[Term]:
    """Return the layout elements, including tables where a cell has more than one text block."""
    containers = {term for term in terms if term.tag in LAYOUT_TAGS}
    for term in reversed(terms[1:]):
        cell_has_blocks = term.parent.tag == "td" and (
            term.tag != TEXT or term.repeated
        )
        if cell_has_blocks or term.tag in _TABLE_PARTS and term in containers:
            containers.add(term.parent)
    for term in terms[1:]:
        if term.tag in _TABLE_PARTS and term.parent in containers:
            containers.add(term)
    return containers


def _find_terms_containing(terms: list[Term], *tags: str) -> set[Term]:
    """Return the elements with any of the given tags, along with their ancestors."""
    matches = set()
    for term in reversed(terms[1:]):
        if term.tag in tags or term in matches:
            matches |= {term, term.parent}
    return matches


def _find_boilerplate(terms: list[Term]) -> set[Term]:
    """Return the boilerplate elements and their descendants."""
    char_counts = Counter()
    for term in reversed(terms[1:]):
        char_counts[term] += sum(
            {n.text: len(n.text) - n.linked_chars for n in term.nodes}.values()
        )
        char_counts[term.parent] += char_counts[term]
    title_ancestors = _find_terms_containing(terms, "h1", "main")
    article_ancestors = _find_terms_containing(terms, "article", "main")

    def wraps_main_content(term: Term) -> bool:
        """Detect an article nested in, e.g., a form, a "has-sidebar" class or an unclosed menu."""
        text_ratio = char_counts[term] / max(char_counts[terms[0]], 1)
        if term.tag in BOILERPLATE_TAGS and term not in article_ancestors:
            return False
        if title_ancestors:
            return term in title_ancestors and text_ratio > 0.5
        return (
            text_ratio > 0.9
            and sum(child.tag in LAYOUT_TAGS for child in term.body) > 1
        )

    boilerplate, article_terms = set(), set()
    for term in terms[1:]:
        words = _tokenize_names(term)
        if ARTICLE_WORDS & {term.tag, *words} or term.parent in article_terms:
            article_terms.add(term)
        is_candidate = (
            term.tag in BOILERPLATE_TAGS
            or term.tag == "form"
            or words & BOILERPLATE_WORDS
        )
        is_article_header = term in title_ancestors and term in article_terms
        if (
            term.parent in boilerplate
            or is_candidate
            and not (is_article_header or wraps_main_content(term))
        ):
            boilerplate.add(term)
    return boilerplate


def _compute_content_stats(terms: list[Term]) -> dict[Term, ContentStats]:
    containers = _find_layout_containers(terms)
    boilerplate = _find_boilerplate(terms)
    stats_by_term = {
        term: ContentStats(
            term in containers,
            term in boilerplate,
            len(term.pages) > len(set(term.pages)),
        )
        for term in terms
    }
    for term in reversed(terms[1:]):
        stats = stats_by_term[term]
        parent_stats = stats_by_term[term.parent]
        parent = term.parent
        if stats.is_furniture:
            continue
        if term.tag == TEXT:
            stats.chars = sum(len(node.text) for node in term.nodes)
            stats.linked = sum(node.linked_chars for node in term.nodes)
            stats.distinct = sum(map(len, {node.text for node in term.nodes}))
            stats.own, stats.n_slots = (
                stats.distinct * (1 - stats.linked / stats.chars),
                1,
            )
            is_labelled = (
                parent.tag in LAYOUT_TAGS
                or bool(parent.names)
                and parent.tag not in HEADING_TAGS
            )
            stats.has_byline = is_labelled and stats.chars <= BYLINE_CHARS * len(
                term.nodes
            )
        # A heading that is constant across pages is the site name, not an article title.
        stats.has_title |= (
            term.tag == "h1" and stats.distinct > MIN_DISTINCT_RATIO * stats.chars
        )
        parent_stats.chars += stats.chars
        parent_stats.linked += stats.linked
        parent_stats.distinct += stats.distinct
        parent_stats.n_slots += stats.n_slots
        parent_stats.has_title |= stats.has_title
        parent_stats.has_byline |= stats.has_byline
        if not stats.is_box or stats.recurs and not stats.is_comment:
            parent_stats.own += stats.own
    return stats_by_term


def _score_content(term: Term, stats_by_term: dict[Term, ContentStats]) -> float:
    """Score an element by its mean direct prose length, boosted near a title or content marker."""
    stats = stats_by_term[term]
    base_score = stats.own / len(term.nodes)
    if term.parent is None or stats.is_comment:
        return base_score
    has_content_marker = any(
        element.tag == "main" or CONTENT_WORDS & _tokenize_names(element)
        for element in (term, term.parent)
    )
    index = term.parent.body.index(term)
    follows_title = any(
        sibling.tag == "h1" for sibling in term.parent.body[max(index - 2, 0) : index]
    )
    markup_weight = 8 if term.tag == "article" else 2 if has_content_marker else 1
    return (
        base_score
        * markup_weight
        * (8 if stats.has_title else 4 if follows_title else 1)
    )


def _path_to_article_root(
    core: Term, stats_by_term: dict[Term, ContentStats]
) -> list[Term]:
    """Return the path from the core up to its <article>, or else to the element with its title."""
    path = [core]
    while path[-1].parent and path[-1].tag != "article":
        path.append(path[-1].parent)
    if path[-1].parent:
        return path
    title_depths = (
        depth
        for depth, ancestor in enumerate(path[:3])
        if stats_by_term[ancestor].has_title
    )
    return path[: next(title_depths, 0) + 1]


def _get_non_template_blocks(slot: Term, distinct_ratio: float) -> list[Node]:
    """Return a slot's text blocks, excluding template paragraphs repeated across articles."""
    n_pages = len(set(slot.pages))
    if (
        slot.parent.tag != "p"
        or n_pages * distinct_ratio < TEMPLATE_PAGES
        or distinct_ratio < MIN_DISTINCT_RATIO
    ):
        return slot.nodes
    page_counts = Counter(
        text for text, _ in set(zip((node.text for node in slot.nodes), slot.pages))
    )
    return [
        node for node in slot.nodes if page_counts[node.text] < TEMPLATE_SHARE * n_pages
    ]


def _get_article_blocks(
    core: Term, stats_by_term: dict[Term, ContentStats]
) -> set[Node]:
    """Return the text blocks of the article with the given core element."""
    path = _path_to_article_root(core, stats_by_term)
    article_root, path_terms = path[-1], set(path)
    distinct_ratio = stats_by_term[core].distinct / max(stats_by_term[core].chars, 1)

    def is_article_content(term: Term, outside_core: bool) -> bool:
        stats = stats_by_term[term]
        if stats.is_furniture or not stats.chars:
            return False
        if (
            term in path_terms
            or term.tag == "h1"
            and article_root.parent
            or stats.has_title
        ):
            return True
        is_plain = term.tag in HEADING_TAGS or not (stats.is_box or term.names)
        if is_plain and not outside_core:
            return not (term.tag in ("ul", "ol") and stats.is_links)
        # A container outside the core must be in an <article> or be a matching sibling of the core.
        continues_core = (term.tag, term.names, term.parent) == (
            core.tag,
            core.names,
            article_root,
        )
        in_scope = (
            not outside_core
            or article_root.tag == "article"
            or continues_core
            and bool(article_root.parent)
        )
        text_varies = (
            stats.distinct >= MIN_DISTINCT_RATIO * distinct_ratio * stats.chars
        )
        is_prose = text_varies and not (stats.is_links or stats.is_comment)
        return is_prose and (in_scope or not stats.is_box)

    blocks = set()
    queue = [(article_root, article_root is not core)]
    for term, outside_core in queue:
        if term.tag == TEXT:
            blocks.update(
                term.nodes
                if article_root.tag == "article"
                else _get_non_template_blocks(term, distinct_ratio)
            )
        children = (
            child for child in term.body if is_article_content(child, outside_core)
        )
        queue.extend((child, outside_core and child is not core) for child in children)
    return blocks


def _join_text_blocks(page: Node, wanted: set[Node]) -> str:
    blocks, stack = [], [page]
    while stack:
        node = stack.pop()
        if node in wanted:
            blocks.append(node.text)
        stack.extend(reversed(node.children))
    return "\n".join(blocks)


def extract_article_texts(terms: list[Term]) -> list[str]:
    """Return the article text of each page in a wrapper. Each site layout gets its own core."""
    stats_by_term = _compute_content_stats(terms)
    candidates = [
        term
        for term in terms[1:]
        if stats_by_term[term].is_box and stats_by_term[term].own
    ]
    core_by_page = {}
    for term in sorted(
        [*candidates, terms[0]], key=lambda term: -_score_content(term, stats_by_term)
    ):
        for page in term.pages:
            core_by_page.setdefault(page, term)
    blocks_by_core = {
        core: _get_article_blocks(core, stats_by_term)
        for core in set(core_by_page.values())
    }
    return [
        _join_text_blocks(page, blocks_by_core[core_by_page[index]])
        for index, page in enumerate(terms[0].nodes)
    ]
