"""Infers the union-free regular expression that generates a site's pages (Crescenzi et al., 2001).

The wrapper is initialised from the first page. Each further token stream is aligned with it, and
mismatches generalise it: differing text becomes a data field, a token missing on one side becomes
optional, and a recurring token forms a repeated group. The children of matched elements are then
aligned in the same way. Each term records its matched nodes, so alignment also extracts the data.
"""

from collections import Counter
from dataclasses import dataclass, field

from trialmetry.llm.markup import TEXT, Node

_CONTAINER_TAGS = {"div", "section", "table", "tr", "td"}
# Above this count, sibling containers of one kind are a list, even if every page has the same number.
MAX_LAYOUT_CONTAINERS = 8


@dataclass(slots=True, eq=False)
class Term:
    """An element or text term of the wrapper, with its matched nodes and their page indices.

    A ``grouped`` term belongs to the same repeated group as the previous term.
    """

    tag: str
    names: str = ""
    parent: "Term | None" = None
    body: list["Term"] = field(default_factory=list)
    nodes: list[Node] = field(default_factory=list)
    pages: list[int] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    grouped: bool = False


def _tokenize_children(parents: list[Node]) -> list[list[tuple]]:
    """Tokenise each parent's children so that nodes that can be aligned have equal tokens.

    Unnamed containers are distinguished by their first child, and also by position if every parent
    has the same number of them: with no mismatch, they count as a fixed layout rather than a list.
    """

    def to_token(node: Node) -> tuple:
        if node.tag in _CONTAINER_TAGS and not node.names:
            return (
                node.tag,
                *((first.tag, first.names) for first in node.children[:1]),
                0,
            )
        return node.tag, node.names

    streams = [[to_token(child) for child in parent.children] for parent in parents]
    for candidate, count in Counter(streams[0]).items():
        is_layout_candidate = candidate[-1] == 0 and 1 < count <= MAX_LAYOUT_CONTAINERS
        if is_layout_candidate and all(
            stream.count(candidate) == count for stream in streams
        ):
            for stream in streams:
                positions = iter(range(count))
                stream[:] = [
                    (*candidate, next(positions)) if token == candidate else token
                    for token in stream
                ]
    return streams


def groups(terms: list[Term]) -> list[list[Term]]:
    """Split terms into consecutive groups that repeat together. Most groups have one term."""
    term_groups = []
    for term in terms:
        if not term.grouped:
            term_groups.append([])
        term_groups[-1].append(term)
    return term_groups


def _align(element: Term) -> None:
    """Generalise the element's body until it matches the children of all its nodes."""
    body, terms_by_token = element.body, {}
    visit_counts = Counter()
    restart_counts = Counter()
    for parent, page_index, stream in zip(
        element.nodes, element.pages, _tokenize_children(element.nodes)
    ):
        cursor, current_term = -1, None
        for node, token in zip(parent.children, stream):
            term = terms_by_token.get(token)
            if term is None:
                term = terms_by_token[token] = Term(node.tag, node.names, element)
                term.grouped = cursor + 1 < len(body) and body[cursor + 1].grouped
                body.insert(cursor + 1, term)
            if term is current_term:
                term.repeated = True
            else:
                position = body.index(term)
                for group_member in body[position + 1 : cursor + 1]:
                    group_member.grouped = True
                restart_counts[term] += position < cursor
                visit_counts[term] += 1
                cursor, current_term = position, term
            term.nodes.append(node)
            term.pages.append(page_index)
    for group in groups(body):
        n_passes = len(element.nodes) + sum(restart_counts[term] for term in group)
        for term in group:
            term.optional = visit_counts[term] < n_passes


def infer_wrapper(pages: list[Node]) -> list[Term]:
    """Infer the pages' wrapper and return its terms in breadth-first order, root first."""
    terms = [Term(pages[0].tag, nodes=pages, pages=list(range(len(pages))))]
    for term in terms:
        if term.tag != TEXT:
            _align(term)
            terms.extend(term.body)
    return terms


def format_wrapper(terms: list[Term]) -> str:
    """Render the wrapper with ``#text`` for data fields and ``?``, ``+`` and ``*`` quantifiers."""
    rendered = {}
    for term in reversed(terms):
        if term.tag == TEXT:
            texts = {node.text for node in term.nodes}
            pattern = repr(texts.pop()) if len(texts) == 1 else TEXT
        else:
            child_groups = [
                [rendered.pop(child) for child in group] for group in groups(term.body)
            ]
            content = "".join(
                parts[0] if len(parts) == 1 else f"({''.join(parts)})+"
                for parts in child_groups
            )
            pattern = f"<{f'{term.tag} {term.names}'.strip()}>{content}</{term.tag}>"
        quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
        rendered[term] = f"({pattern}){quantifier}" if quantifier else pattern
    return rendered[terms[0]]
