"""Split HTML pages into text blocks (the text between block-level tags) and compute a feature vector for each block."""

import html
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playlake.llm import arrays
from playlake.llm.words import split_words

# Block-level elements that contain text, and those used for layout. All other elements are treated as inline.
TEXT_TAGS = "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table caption tr th".split()
LAYOUT_TAGS = """article main section div td nav menu header footer aside address dialog details summary center
    form fieldset legend label button select option""".split()
# Common keywords in `class`, `id` and `role` attributes, grouped by the kind of element they indicate.
HINTS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination skip tags toolbar",
    "header": "brand head header logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement adverts promo promoted sponsor sponsored",
    "form": "login newsletter search share sharing signup social subscribe",
    "comment": "comment comments discussion disqus feedback replies reply respond responses",
    "hidden": "hidden",
}
FEATURE_BITS = {
    name: 1 << n
    for n, name in enumerate(
        [*TEXT_TAGS, *LAYOUT_TAGS, *(f".{kind}" for kind in HINTS)]
    )
}

_HINT_BITS = {
    word: FEATURE_BITS[f".{kind}"]
    for kind, words in HINTS.items()
    for word in words.split()
}
_UNRELIABLE_BITS = sum(
    FEATURE_BITS[name]
    for name in ["form", "table", "tr", "td", *(f".{kind}" for kind in HINTS)]
)
_LAYOUT_TAG_SET = frozenset(LAYOUT_TAGS)
# Open elements that each start tag implicitly closes. Any block-level start tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Every alternative can also terminate at the end of input, so unclosed markup does not cause backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HINT_ATTR_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", re.IGNORECASE
)
# Class name prefixes that blog engines use to categorise posts. They describe the topic, not the element's role.
_TAXONOMY_PREFIXES = (
    "author cat categories category format series status tag term topic type".split()
)
# Names such as `has-sidebar` are skipped because they describe a neighbouring element, not this one.
_HINT_WORD_PATTERN = re.compile(
    rf"(?<![\w-])(?:{'|'.join(_TAXONOMY_PREFIXES)})[-_][\w-]+|\b(?:has|no|with)-\w+|([A-Z]?[a-z]+|[A-Z]+)"
)
_HIDDEN_ATTR_PATTERN = re.compile(
    r"""\shidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""",
    re.IGNORECASE,
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

WORD_BUCKETS = 32
_N_NUMERIC_FEATURES = 9
VECTOR_SIZE = 2 * len(FEATURE_BITS) + WORD_BUCKETS + _N_NUMERIC_FEATURES


class Block(NamedTuple):
    """A text block. `path` is the `FEATURE_BITS` bitmask of all enclosing elements, and `own` that of the innermost.

    `container` is the id of the innermost enclosing layout element, excluding a `div` that directly wraps the text.
    """

    text: str
    path: int
    own: int
    container: int
    depth: int
    link_chars: int


class _Element(NamedTuple):
    tag: str
    path: int
    own: int
    container: int
    outer_container: int


def _hint_bits(attributes: str) -> int:
    bits = FEATURE_BITS[".hidden"] if _HIDDEN_ATTR_PATTERN.search(attributes) else 0
    for word in _HINT_WORD_PATTERN.findall(
        " ".join(_HINT_ATTR_PATTERN.findall(attributes))
    ):
        bits |= _HINT_BITS.get(word.lower(), 0)
    return bits


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text))
        if "&" in text
        else text
    )


def split_blocks(page: str | None) -> list[Block]:
    """Split possibly malformed HTML into text blocks, decoding entities and collapsing whitespace."""
    parts = _MARKUP_PATTERN.split(f"{page or ''}<br>")
    blocks = []
    stack = [_Element("", 0, 0, 0, 0)]
    open_counts = Counter()
    text_buffer, link_chars, in_link = [], 0, False

    def pop_element() -> str:
        open_counts[tag := stack.pop().tag] -= 1
        return tag

    # An unterminated tag or script consumes the trailing <br>, so add another to flush the last block.
    tokens = zip(
        parts[::5], [*parts[2::5], ""], [*parts[3::5], "br"], [*parts[4::5], ""]
    )
    for token_id, (text, is_end_tag, tag, attributes) in enumerate(tokens, 1):
        if text:
            text_buffer.append(_decode_entities(text))
            link_chars += len(text) if in_link else 0
        tag = (tag or "").lower()
        if tag == "a":
            in_link = not is_end_tag
        if tag not in FEATURE_BITS and tag not in ("br", "hr"):
            continue
        if text_buffer:
            if text := " ".join("".join(text_buffer).split()):
                parent = stack[-1]
                container = (
                    parent.outer_container if parent.tag == "div" else parent.container
                )
                blocks.append(
                    Block(
                        text, parent.path, parent.own, container, len(stack), link_chars
                    )
                )
            text_buffer, link_chars = [], 0
        if is_end_tag:
            in_link = False
            while open_counts[tag] and pop_element() != tag:
                pass
        elif tag in FEATURE_BITS:
            while stack[-1].tag == "p" or stack[-1].tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                pop_element()
            parent = stack[-1]
            own_bits = FEATURE_BITS[tag] | (_hint_bits(attributes) if attributes else 0)
            if parent.path & FEATURE_BITS["article"]:
                # A header inside an article contains the headline, so don't flag it as a page header.
                own_bits &= ~(FEATURE_BITS["header"] | FEATURE_BITS[".header"])
            container = token_id if tag in _LAYOUT_TAG_SET else parent.container
            stack.append(
                _Element(
                    tag, parent.path | own_bits, own_bits, container, parent.container
                )
            )
            open_counts[tag] += 1
    return blocks


def vectors(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block: tag flags, a hashed bag of words, and size and position features."""
    blocks = [block for page in pages for block in page]
    if not blocks:
        return np.zeros((0, VECTOR_SIZE), np.float32)
    texts, *numeric_fields = zip(*blocks)
    path_bits, own_bits, container, depth, link_chars = np.array(
        numeric_fields, np.int64
    )
    bit_positions = np.arange(len(FEATURE_BITS))
    bounds = np.cumsum([0, *map(len, pages)])
    page_ids = arrays.owners(bounds)
    n_chars = np.fromiter(map(len, texts), np.int64)
    # Clear unreliable bits shared by every block of a page (e.g. a page-wide form), since they carry no signal.
    page_starts = arrays.run_starts(page_ids)
    page_wide_bits = np.bitwise_and.reduceat(path_bits, page_starts) & _UNRELIABLE_BITS
    has_multiple_containers = np.minimum.reduceat(
        container, page_starts
    ) != np.maximum.reduceat(container, page_starts)
    path_bits &= ~np.repeat(
        page_wide_bits * has_multiple_containers,
        np.diff(page_starts, append=len(blocks)),
    )

    words = split_words(pa.array(texts, pa.large_string()))
    flat_indices = arrays.owners(words.bounds) * WORD_BUCKETS + (
        words.hashes() % np.uint64(WORD_BUCKETS)
    ).view(np.int64)
    bag_of_words = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(len(blocks), -1)

    non_link_chars = np.maximum(n_chars - link_chars, 0)
    _, container = np.unique(page_ids << 32 | container, return_inverse=True)
    numeric_features = [
        np.log1p(np.minimum(words.counts, 200)) / 4,
        np.minimum(link_chars / n_chars, 1),
        [text.endswith((".", "!", "?")) for text in texts],
        ["©" in text for text in texts],
        np.minimum(depth, 12) / 12,
        (np.arange(len(blocks)) - bounds[page_ids] + 0.5) / np.diff(bounds)[page_ids],
        np.bincount(container, non_link_chars)[container]
        / (np.bincount(page_ids, non_link_chars)[page_ids] + 1),
        np.r_[False, container[1:] == container[:-1]],
        np.bincount(container, (own_bits & FEATURE_BITS["h1"]) > 0)[container] > 0,
    ]
    columns = [
        path_bits[:, None] >> bit_positions & 1,
        own_bits[:, None] >> bit_positions & 1,
        bag_of_words / (words.counts[:, None] + 4),
        *numeric_features,
    ]
    return np.column_stack([np.asarray(column, np.float32) for column in columns])
