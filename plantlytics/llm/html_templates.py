"""Main text extraction from web pages, by inferring each host's template from equivalence classes.

Tokens that a template emits together occur equally often on every page, so a host's tokens are
grouped by their occurrence vector across its pages. A class is part of the template if it is large,
frequent, consistently ordered and properly nested with the others. Content between template
tokens is data, and the slot with the most prose across the host is the article (Arasu and
Garcia-Molina, "Extracting Structured Data from Web Pages", 2003).

Occurrence vectors are stored as sums of hashes, so a billion-page host aggregates like any other.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlytics.llm.arrays import iter_slices
from plantlytics.llm.frames import make_temp_column_names, sanitize_text, join_as_struct
from plantlytics.llm.html_tokens import (
    HEADING_TAGS,
    TextBlock,
    Element,
    Page,
    parse_page,
)
from plantlytics.operators.joins import join_lookup
from plantlytics.operators.lineage import checkpoint, checkpoint_with_metrics
from plantlytics.operators.sizing import broadcast_within_limit

_ROOT_TOKEN = 0
_MAX_BUFFERED_TOKENS = 200_000
# Text in these elements is attributed to the enclosing container.
_ITEM_TAGS = HEADING_TAGS | {"p", "pre", "li", "dd", "dt", "figcaption"}
# These elements are never the article body themselves, no matter how much of its text they contain.
_INSET_TAGS = frozenset(["blockquote", "dl", "figure", "li", "ol", "ul"])


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for template inference.

    A class needs ``min_size`` tokens and must occur on ``min_share`` of its host's pages (at least
    two). Template text among the article's paragraphs or in its heading may be a false positive,
    so it is dropped only if it occurs on at least ``trusted_pages`` pages.
    """

    min_size: int = 3
    min_share: float = 0.1
    trusted_pages: int = 10


class TemplateToken(NamedTuple):
    """A template token's class, rank in that class, page count and its element's mean prose length."""

    vector: int
    rank: int
    pages: int
    prose: float


def extract_main_text(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Add ``text``: the article blocks from each full ``html`` document, joined by newlines.

    Character references are decoded, and whitespace within a block is collapsed to one space.
    Elements marked as boilerplate (menus, ads, comments, etc.) are dropped even if they vary by
    page. A null or empty page gives an empty string. Extraction uses only the page's own slots if
    its ``url`` is null or has no host, or if its host has no other pages or only duplicates.
    """
    templates = infer_templates(pages, config).groupBy(F.col("host").alias("key"))
    # The list is bounded: a host has at most (mean tokens per page) / min_share frequent tokens.
    token_list = F.collect_list(F.struct("token", *TemplateToken._fields))
    templates, metrics = checkpoint_with_metrics(
        templates.agg(token_list.alias("parts")), parts=F.sum(F.size("parts"))
    )
    templates = broadcast_within_limit(templates, metrics["parts"] or 0)

    @F.arrow_udf("string")
    def extract(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, hosts, token_lists in batches:
            for row_slice in iter_slices(htmls):
                texts = _iter_main_texts(
                    htmls[row_slice], hosts[row_slice], token_lists[row_slice], config
                )
                yield pa.array(texts, pa.string())

    [template_col] = make_temp_column_names(pages, "template")
    return (
        join_as_struct(pages, _extract_host(), templates, template_col)
        .withColumn(
            "text",
            extract(
                sanitize_text("html"), _extract_host(), F.col(template_col)["parts"]
            ),
        )
        .drop(template_col)
    )


def infer_templates(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return ``(host, token, vector, rank, pages, prose)`` for tokens in large, frequent classes."""
    host_pages = pages.select(
        _extract_host().alias("host"), sanitize_text("html").alias("html")
    ).dropna()
    schema = "host string, token long, pages long, vector long, place long, prose long"
    token_stats = checkpoint(
        host_pages.mapInArrow(_aggregate_token_stats, schema)
        .groupBy("host", "token")
        .agg(
            *(F.sum(name).alias(name) for name in ("pages", "vector", "place", "prose"))
        )
        .filter("pages > 1")
    )
    host_totals = token_stats.filter(F.col("token") == _ROOT_TOKEN).selectExpr(
        "host", "pages AS all_pages"
    )
    class_window = Window.partitionBy("host", "pages", "vector")
    return (
        join_lookup(token_stats, host_totals, ["host"])
        .filter(F.col("pages") >= config.min_share * F.col("all_pages"))
        .withColumn("size", F.count("*").over(class_window))
        .withColumn(
            "rank", F.row_number().over(class_window.orderBy("place", "token")) - 1
        )
        .filter(F.col("size") >= config.min_size)
        .selectExpr(
            "host", "token", "vector", "rank", "pages", "prose / pages AS prose"
        )
    )


def extract_page_text(
    page: Page,
    template: dict[int, TemplateToken],
    config: TemplateConfig = TemplateConfig(),
) -> str:
    """Extract the article text from one page, given its host's candidate equivalence classes."""
    valid_classes = find_valid_classes(page, template)
    valid_tokens = {
        token: entry
        for token, entry in template.items()
        if entry.vector in valid_classes
    }
    blocks = _get_content_blocks(page)
    data_blocks = [
        block for block in blocks if page.tokens[block.position] not in valid_tokens
    ]
    if not any(block.prose for block in data_blocks):
        data_blocks, valid_tokens = blocks, {}
    if not data_blocks:
        return ""

    # Score each slot by its element's mean prose length across the host, excluding template text.
    total_prose = _count_prose_by_element(page, blocks)
    data_prose = _count_prose_by_element(page, data_blocks)

    def score_element(element: Element) -> tuple[bool, float, int]:
        page_prose = data_prose[element]
        entry = valid_tokens.get(element.role)
        mean_prose = (
            entry.prose - (total_prose[element] - page_prose) if entry else page_prose
        )
        return page_prose > 0, mean_prose * (4 if element.article else 1), page_prose

    first, last = _find_article_span(
        page, max(data_prose, key=score_element), data_blocks
    )
    data_positions = {block.position for block in data_blocks}
    data_roles = {block.element.role for block in data_blocks}

    def is_article_block(block: TextBlock) -> bool:
        if block.position in data_positions:
            return True
        is_ambiguous = block.element.role in data_roles or block.element.tag == "h1"
        return (
            is_ambiguous
            and valid_tokens[page.tokens[block.position]].pages < config.trusted_pages
        )

    return "\n".join(
        b.text for b in blocks if first <= b.position <= last and is_article_block(b)
    )


def find_valid_classes(page: Page, template: dict[int, TemplateToken]) -> set[int]:
    """Return the equivalence classes that are valid on this page.

    A valid class contains markup, and each repetition has all its tokens in order. Repetitions must
    nest between adjacent tokens of any other class; if two interleave, the less frequent is dropped.
    """
    markup_roles = {element.role for element in page.elements}
    entries = [template[token] for token in page.tokens if token in template]
    ranks = defaultdict(list)
    support = {entry.vector: entry.pages for entry in entries}
    for entry in entries:
        ranks[entry.vector].append(entry.rank)
    sizes = {vector: max(class_ranks) + 1 for vector, class_ranks in ranks.items()}
    valid_classes = {
        vector
        for vector in {
            template[role].vector for role in markup_roles if role in template
        }
        if ranks[vector]
        == [*range(sizes[vector])] * (len(ranks[vector]) // sizes[vector])
    }
    open_classes = []
    for vector, rank, *_ in entries:
        if rank == 0 and vector in valid_classes:
            open_classes.append(vector)
        while vector in valid_classes and open_classes[-1] != vector:
            less_frequent = min(
                vector, open_classes[-1], key=lambda v: (support[v], sizes[v], v)
            )
            valid_classes.remove(less_frequent)
            open_classes.remove(less_frequent)
        if rank == sizes[vector] - 1 and vector in valid_classes:
            open_classes.pop()
    return valid_classes


def _iter_main_texts(
    htmls: pa.Array, hosts: pa.Array, token_lists: pa.Array, config: TemplateConfig
) -> Iterator[str]:
    templates = {}
    for html, host, entries in zip(htmls, hosts.to_pylist(), token_lists):
        if host not in templates:
            templates[host] = {
                entry.pop("token"): TemplateToken(**entry)
                for entry in entries.as_py() or ()
            }
        yield extract_page_text(parse_page(html.as_py()), templates[host], config)


def _extract_host() -> Column:
    host = F.regexp_extract(
        F.col("url").cast("string"), r"//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _aggregate_token_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums for each host and token, over the pages that contain the token.

    ``vector`` sums a hash of the page and the token's count on it; ``place`` sums its first position.
    """
    partial_sums = {}

    def flush() -> pa.RecordBatch:
        columns = zip(*((*key, *values) for key, values in partial_sums.items()))
        names = ["host", "token", "pages", "vector", "place", "prose"]
        batch = pa.record_batch(list(map(pa.array, columns)), names)
        partial_sums.clear()
        return batch

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = parse_page(html.as_py())
            page_hash = hash(tuple(page.tokens))
            prose_by_role = Counter()
            for element, num_chars in _count_prose_by_element(
                page, _get_content_blocks(page)
            ).items():
                prose_by_role[element.role] += num_chars
            for position, (token, count) in enumerate(Counter(page.tokens).items()):
                num_pages, vector, position_sum, num_chars = partial_sums.get(
                    (host, token), (0, 0, 0, 0)
                )
                vector += hash((page_hash, count)) % (1 << 30)
                num_chars += prose_by_role[token] // count
                partial_sums[host, token] = (
                    num_pages + 1,
                    vector,
                    position_sum + position,
                    num_chars,
                )
            if len(partial_sums) >= _MAX_BUFFERED_TOKENS:
                yield flush()
    if partial_sums:
        yield flush()


def _get_content_blocks(page: Page) -> list[TextBlock]:
    """Return the text blocks outside boilerplate elements such as menus and ads.

    Ancestors of ``main``, or of an article containing the headline, are treated as layout wrappers
    regardless of their names, as is a form that wraps the whole page.
    """
    wrappers = set()
    for element in page.elements:
        if element.tag == "main" or (element.tag == "h1" and element.article):
            ancestor = (element.article or element).parent
            while ancestor and ancestor not in wrappers:
                wrappers.add(ancestor)
                ancestor = ancestor.parent
    end = page.elements[0].last - 1
    wrappers.update(e for e in page.elements[1:2] if e.tag == "form" and e.last == end)
    boilerplate = set()
    for element in page.elements:
        if element.parent in boilerplate or (
            element.is_furniture and element not in wrappers
        ):
            boilerplate.add(element)
    return [block for block in page.blocks if block.element not in boilerplate]


def _count_prose_by_element(page: Page, blocks: list[TextBlock]) -> Counter[Element]:
    """Sum the prose length of ``blocks``, grouped by the container element of each paragraph."""
    is_block = [0] * (len(page.tokens) + 1)
    for block in page.blocks:
        is_block[block.position + 1] = 1
    blocks_before = list(accumulate(is_block))
    containers = {}
    sibling_counts = Counter(
        (element.parent, element.role) for element in page.elements
    )
    for element in page.elements:
        has_single_block = (
            blocks_before[element.last] - blocks_before[element.first] == 1
        )
        is_repeated = sibling_counts[element.parent, element.role] > 1
        is_item = element.tag in _ITEM_TAGS or (has_single_block and is_repeated)
        containers[element] = containers[element.parent] if is_item else element
    prose_by_element = Counter()
    for block in blocks:
        prose_by_element[containers[block.element]] += block.prose
    return prose_by_element


def _find_article_span(
    page: Page, body: Element, data_blocks: list[TextBlock]
) -> tuple[int, int]:
    """Return the token span of the enclosing ``article``, or else from the headline to the body's end.

    Sibling elements with the same name are treated as continuations of the body.
    """
    while body.tag in _INSET_TAGS:
        body = body.parent
    sections = [body.article or body]
    if body.is_named and not body.article:
        sections = [
            e for e in page.elements if e.parent is body.parent and e.role == body.role
        ]
    headline_positions = [
        b.position
        for b in data_blocks
        if b.element.tag == "h1" and b.position < sections[0].last
    ]
    return min([sections[0].first, *headline_positions[-1:]]), sections[-1].last
