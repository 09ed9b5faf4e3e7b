"""Extract the main text of web pages by removing boilerplate repeated across a site.

Every element subtree is hashed, Spark counts the pages per host that contain it, and recurring
subtrees are removed. Repetition cannot identify reader comments, one-off ads or the menus of a
single-page host, so elements that the markup labels as such are removed too.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, collect_set, explode, xxhash64

from offblock.llm.batches import sliced_udf, make_struct_array
from offblock.llm.frames import (
    sanitize_text,
    with_struct_fields,
    left_join_as_struct,
    working_table,
)
from offblock.llm.markup import HEADINGS, PROSE_TAGS, Block, Element, Page
from offblock.llm.urls import url_host
from offblock.sources.stored import interim_tables

# Tags, ARIA roles and words in class names or ids that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies foot footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe".split()
)
# Class names such as "has-sidebar" or "tag-social" describe an element's content, not its purpose.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|no|with|without|category|tag)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_EXTRACTED_SCHEMA = "struct<text: string, n_blocks: long, n_template_blocks: long>"
_MAX_LINK_DENSITY = 0.5
_MIN_ARTICLE_SHARE = 0.2
_TITLED_WEIGHT = 3


@dataclass(frozen=True)
class SiteTemplates:
    """Thresholds for classifying a recurring subtree as part of its site's template.

    A subtree outside the article must occur on ``min_pages`` of the host's pages. Inside the article,
    where authors also repeat themselves, it must occur on ``min_body_pages`` pages and ``min_body_share``
    of the host's pages. Pages with identical articles count once, so a duplicated article is not
    mistaken for boilerplate.
    """

    min_pages: int = 3
    min_body_pages: int = 6
    min_body_share: float = 0.8

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace ``html`` with the main ``text``, adding ``n_blocks`` (total parsed) and ``n_template_blocks``.

        Character references are decoded, whitespace is collapsed, and blocks are joined with a single
        space in page order. Null or empty HTML produces empty text. A page whose ``url`` has no host
        belongs to no site and is filtered by its markup alone. Ids may be null, and duplicate rows get
        identical results.
        """
        html = sanitize_text("html")
        host = url_host(sanitize_text("url"))
        key = xxhash64("page_id", "url", "html")
        with interim_tables(pages.sparkSession) as retain:
            recurring = retain(
                _find_recurring_subtrees(
                    pages.select(key, html, host).toDF("key", "html", "host")
                )
            )
        joined, match_col = left_join_as_struct(pages, key, recurring)
        extract_udf = sliced_udf(self._main_texts, _EXTRACTED_SCHEMA)
        return with_struct_fields(
            joined,
            extract_udf(html, host, col(match_col)["recurring"]),
            ["html", match_col],
        )

    def _main_texts(
        self, htmls: pa.Array, hosts: pa.Array, recurring: pa.Array
    ) -> pa.Array:
        pages_with_subtrees = zip(
            _parse_pages(htmls, hosts), recurring.to_pylist(), strict=True
        )
        results = [
            self._main_text(page, subtrees or [])
            for page, subtrees in pages_with_subtrees
        ]
        texts, block_counts, template_counts = zip(*results, strict=True)
        return make_struct_array(
            text=pa.array(texts),
            n_blocks=pa.array(block_counts),
            n_template_blocks=pa.array(template_counts),
        )

    def _main_text(
        self, page: Page, recurring: list[list[int]]
    ) -> tuple[str, int, int]:
        page_counts = {subtree: count for subtree, count, _ in recurring}
        page_set_hashes = {
            subtree: page_set_hash for subtree, _, page_set_hash in recurring
        }
        article_roots = _map_to_subtree_roots(page, _is_article)
        blocks, body = _find_main_content(page, article_roots, page_counts)
        body_elements = _map_to_subtree_roots(
            page, lambda element: element is body or element.tag == "h1"
        )
        wrappers = _with_ancestors(page, lambda element: element is body)
        num_copies = page_counts.get(body.key, 1) - 1
        num_host_pages = page_counts.get(page.host_key, 1) - num_copies
        body_threshold = max(self.min_body_pages, self.min_body_share * num_host_pages)

        def is_template(element: Element) -> bool:
            num_pages = page_counts.get(element.key, 1)
            if element in body_elements or element in wrappers:
                return num_pages - num_copies >= body_threshold
            # A subtree that occurs on exactly the same pages as the article was copied along with it.
            return num_pages >= self.min_pages and page_set_hashes.get(
                element.key
            ) != page_set_hashes.get(body.key)

        def is_menu(block: Block) -> bool:
            owner = block.owner
            is_prose = owner in article_roots or (
                owner in body_elements and (owner.tag == "p" or owner.tag in HEADINGS)
            )
            return not is_prose and block.link_chars > _MAX_LINK_DENSITY * len(
                block.text
            )

        template = _map_to_subtree_roots(page, is_template)
        text = " ".join(
            block.text
            for block in blocks
            if block.owner not in template and not is_menu(block)
        )
        return (
            text,
            len(page.blocks),
            sum(block.owner in template for block in page.blocks),
        )


def _parse_pages(htmls: pa.Array, hosts: pa.Array) -> Iterator[Page]:
    return map(Page, htmls.to_pylist(), hosts.to_pylist())


def _find_recurring_subtrees(pages: DataFrame) -> DataFrame:
    """Return, per page ``key``, the ``recurring`` subtrees that also occur on pages with different content.

    Each entry holds the subtree's key, the number of distinct page contents it occurs with, and a hash
    of that set of contents.
    """
    fingerprint = sliced_udf(
        _fingerprint_pages, "struct<content: long, subtrees: array<long>>"
    )("html", "host")
    fingerprints = working_table(
        with_struct_fields(pages, fingerprint, ["html", "host"]), "outlines"
    )
    subtrees = fingerprints.select(
        "key", "content", explode("subtrees").alias("subtree")
    )
    counts = (
        subtrees.select("subtree", "content")
        .distinct()
        .groupBy("subtree")
        .agg(F.count("*").alias("count"), bit_xor("content").alias("carriers"))
        .where(col("count") > 1)
    )
    recurring = (
        subtrees.join(
            working_table(counts, "subtree-counts").hint("shuffle_hash"), "subtree"
        )
        .groupBy("key")
        .agg(collect_set(array("subtree", "count", "carriers")).alias("recurring"))
    )
    return working_table(recurring, "recurring-subtrees")


def _fingerprint_pages(htmls: pa.Array, hosts: pa.Array) -> pa.StructArray:
    """Return each page's content hash and the distinct keys of its subtrees that contain text.

    The host key is included with the subtree keys so that pages can be counted per host.
    """
    content_hashes, subtrees = [], []
    for page, host in zip(_parse_pages(htmls, hosts), hosts.to_pylist(), strict=True):
        blocks, _ = _find_main_content(
            page, _map_to_subtree_roots(page, _is_article), {}
        )
        content_hashes.append(
            xxhash.xxh3_64_intdigest("\n".join(block.text for block in blocks).encode())
            >> 1
        )
        keys = {
            page.host_key,
            *(element.key for element in page.elements if element.chars),
        }
        subtrees.append(list(keys) if host else [])
    return make_struct_array(
        content=pa.array(content_hashes),
        subtrees=pa.array(subtrees, pa.list_(pa.int64())),
    )


def _map_to_subtree_roots(
    page: Page, predicate: Callable[[Element], bool]
) -> dict[Element, Element]:
    """Map matching elements and their descendants to the root of the outermost matching subtree."""
    roots: dict[Element, Element] = {}
    for element in page.elements:
        if element.parent in roots:
            roots[element] = roots[element.parent]
        elif predicate(element):
            roots[element] = element
    return roots


def _with_ancestors(page: Page, predicate: Callable[[Element], bool]) -> set[Element]:
    """Return the matching elements and all their ancestors."""
    result = set()
    for element in reversed(page.elements):
        if element in result or predicate(element):
            result.update((element, element.parent))
    return result


def _find_main_content(
    page: Page, article_roots: dict[Element, Element], page_counts: dict[int, int]
) -> tuple[list[Block], Element]:
    """Return the blocks that the markup identifies as content, and their highest-scoring container.

    Text is downweighted by the number of pages it occurs on, so a long legal footer does not outweigh
    a short story. Text in the same container as the page title is boosted.
    """
    num_host_pages = page_counts.get(page.host_key, 1)
    boilerplate = _find_labelled_boilerplate(page)
    blocks = [block for block in page.blocks if block.owner not in boilerplate]

    def score_block(block: Block) -> float:
        idf = math.log((num_host_pages + 1) / page_counts.get(block.owner.key, 1))
        return (len(block.text) - block.link_chars) * idf

    content_blocks = [block for block in blocks if block.owner in article_roots]
    has_title = any(block.owner.tag == "h1" for block in content_blocks)
    if not has_title and sum(
        map(score_block, content_blocks)
    ) <= _MIN_ARTICLE_SHARE * sum(map(score_block, blocks)):
        main_elements = _map_to_subtree_roots(page, _is_main)
        content_blocks = [
            block for block in blocks if block.owner in main_elements
        ] or blocks
    scores: Counter[Element] = Counter()
    for block in content_blocks:
        owner = block.owner
        container = article_roots.get(owner) or (
            owner.parent if owner.tag in PROSE_TAGS else owner
        )
        scores[container] += score_block(block) * (
            _TITLED_WEIGHT if container.has_landmark and owner.tag != "h1" else 1
        )
    return content_blocks, max(scores, key=scores.get, default=page.elements[0])


def _is_article(element: Element) -> bool:
    return "article" in (element.tag, element.attributes.get("role"))


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))


def _find_labelled_boilerplate(page: Page) -> dict[Element, Element]:
    """Return the subtrees labelled as boilerplate, ignoring labels on wrappers of the main content."""
    first_article = next(filter(_is_article, page.elements), None)

    def is_content(element: Element) -> bool:
        has_most_text = 2 * element.chars > page.elements[0].chars
        if element.has_landmark:
            return has_most_text or _is_article(element) or _is_main(element)
        return element.tag == "body" or (has_most_text and element is first_article)

    wrappers = _with_ancestors(page, is_content)
    sections = _map_to_subtree_roots(
        page, lambda element: element.tag in ("article", "main", "section")
    )
    return _map_to_subtree_roots(
        page,
        lambda node: node not in wrappers
        and _has_boilerplate_label(node, node in sections),
    )


def _has_boilerplate_label(element: Element, in_section: bool) -> bool:
    """Check for a boilerplate tag, role, class or id. Headers count unless they belong to a content section."""
    tag, attributes = element.tag, element.attributes
    words = {tag}
    if attributes and tag not in HEADINGS:
        names = _DESCRIPTIVE_NAME.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        words.update(map(str.lower, _NAME_WORD.findall(names)))
    return (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
        or (
            "header" in words
            and not in_section
            and words.isdisjoint(("article", "entry", "post"))
        )
    )
