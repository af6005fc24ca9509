"""Extract the main text of web pages from the variable slots in the article region of each host's template."""

import json
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import ColumnLike
from callfloor.llm.frames import restore_input_columns, nest_input_columns
from callfloor.llm.html_pages import TEXT_TAGS, Role, Token, tokenize_page
from callfloor.llm.html_templates import TemplateSettings, infer_templates
from callfloor.llm.tasks import iter_chunk_slices, encode_utf8
from callfloor.operators.core.joins import Lookup
from callfloor.sources.scratch import stage_table

# The article is the innermost element with at least this fraction of a page's expected prose.
_MAIN_CONTENT_RATIO = 2 / 3
# Weights for static template text and for text in repeated records (such as comments) when locating the article.
_FIXED_WEIGHT, _RECORD_WEIGHT = 0.05, 0.25
# An element above this link density is a menu, unless it is a heading or a paragraph of an article.
_MENU_LINK_DENSITY = 0.7
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset("blockquote caption figcaption p pre".split())


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Replace ``html`` with ``text``: the article's blocks in document order, one per line, with whitespace collapsed.

    The host's template identifies recurring elements, their average prose length and their static text. The region
    containing most of the prose is extracted, excluding static text in its own or any enclosing equivalence class.
    A class nested inside the region is an optional or repeated part of a slot, so its text is kept. Only marked
    boilerplate and link lists are removed from a slot. If a host has too few pages to infer a template, every
    block is a slot and the page's own statistics are used.

    Null or empty ``html``, or a page without an article, gives empty text. Long, truncated and deeply nested
    pages are parsed in full. Pages whose ``url`` is null or has no host get no template. Duplicate rows are
    preserved, get the same text and do not affect other pages. If two regions tie, their common ancestor is used.
    Other columns pass through, but an existing ``text`` column is overwritten. Empty input gives empty output.
    """
    keyed_df = nest_input_columns(
        pages,
        host=extract_host("url"),
        page=F.xxhash64("url", "html"),
        html=encode_utf8("html"),
    )
    keyed_df = keyed_df.withColumn("original", F.col("original").dropFields("html"))
    tokens_df = infer_templates(keyed_df.filter("host IS NOT NULL"), settings)
    entries = F.sort_array(F.collect_list(F.array(*tokens_df.drop("host").columns)))
    templates_df = stage_table(
        tokens_df.groupBy("host").agg(F.to_json(entries).alias("template"))
    )

    def extract(html_batch: pa.Array, template_batch: pa.Array) -> pa.Array:
        texts = [
            "\n".join(
                _extract_article_blocks(
                    tokenize_page(html.decode(errors="replace")),
                    _Template.decode(template),
                )
            )
            for chunk in iter_chunk_slices(html_batch)
            for html, template in zip(
                html_batch[chunk].to_pylist(), template_batch[chunk].to_pylist()
            )
        ]
        return pa.array(texts, pa.string())

    joined_df = Lookup.measured(templates_df, ["host"]).attach(keyed_df, "page")
    return restore_input_columns(
        joined_df.withColumn(
            "text", F.arrow_udf(extract, "string")("html", "template")
        ),
        "text",
    )


def extract_host(url: ColumnLike) -> Column:
    """Return the lowercase hostname of a URL, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]+)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


@dataclass
class _ElementStats:
    """Average per-page character counts for an element's direct text, and whether it can repeat within a page."""

    prose: float = 0.0
    linked: float = 0.0
    fixed: float = 0.0
    repeats: bool = False


@dataclass(frozen=True)
class _Template:
    elements: dict[int, _ElementStats] = field(default_factory=dict)
    classes: dict[int, int] = field(default_factory=dict)

    @staticmethod
    @lru_cache(maxsize=256)
    def decode(template_json: str | None) -> "_Template":
        template = _Template()
        entries = json.loads(template_json or "[]")
        for token, element, support, total, vector, prose, linked in entries:
            template.classes[token] = vector
            if element is None:
                template.elements[token] = _ElementStats(
                    prose / support, linked / support, repeats=total > support
                )
        support_by_token = {token: support for token, _, support, *_ in entries}
        for _, element, *_, prose, _ in entries:
            if element is not None:
                template.elements[element].fixed += prose / support_by_token[element]
        return template

    def classes_around(self, role: Role | None) -> set[int]:
        """Return the equivalence classes of an element and its ancestors."""
        enclosing_classes = set()
        while role:
            enclosing_classes.add(self.classes.get(role.token))
            role = role.parent
        return enclosing_classes - {None}


def _extract_article_blocks(tokens: list[Token], template: _Template) -> list[str]:
    blocks = [token for token in tokens if token.text]
    roles = dict.fromkeys(token.role for token in tokens)
    role_stats = {role: _ElementStats(repeats=role.count > 1) for role in roles}
    for block in blocks:
        role_stats[block.role].prose += block.prose
        role_stats[block.role].linked += block.linked
    role_stats = {
        role: template.elements.get(role.token, page_stats)
        for role, page_stats in role_stats.items()
    }

    boilerplate = _find_boilerplate_roles(role_stats)
    region = _find_main_content_region(
        role_stats, boilerplate, Counter(block.role for block in blocks)
    )
    content_roles = {region}
    for role in role_stats:
        if role.parent in content_roles and role not in boilerplate:
            content_roles.add(role)
    prose_tags = _HEADING_TAGS | _PARAGRAPH_TAGS if region.parent else _HEADING_TAGS
    content_roles = {
        role
        for role in content_roles
        if role.tag in prose_tags or not _is_menu(role_stats[role])
    }

    enclosing_classes = template.classes_around(region)
    slots = [
        block
        for block in blocks
        if template.classes.get(block.token) not in enclosing_classes
    ]
    if not any(block.role in content_roles for block in slots):
        # A region with no slots means the host serves the same article with varying surrounding content.
        slots = blocks
    body_indices = [i for i, block in enumerate(slots) if block.role in content_roles]
    if body_indices and all(slots[i].role.tag != "h1" for i in body_indices):
        # The headline is often just outside the element that contains the paragraphs.
        body_indices = [
            i
            for i in range(body_indices[0])
            if _is_headline(slots[i], region, boilerplate)
        ][-1:] + body_indices
    return [slots[i].text for i in body_indices]


def _subtree_totals(values: dict[Role, float]) -> dict[Role, float]:
    """Sum each role's value with those of its descendants. Roles must be in document order."""
    totals = dict(values)
    for role in reversed(totals):
        if role.parent:
            totals[role.parent] += totals[role]
    return totals


def _find_boilerplate_roles(role_stats: dict[Role, _ElementStats]) -> set[Role]:
    """Return the roles marked as boilerplate and their descendants.

    The marker is ignored on an element that contains the article and most of the prose.
    """
    prose_totals = _subtree_totals(
        {role: stats.prose for role, stats in role_stats.items()}
    )
    landmark_counts = _subtree_totals(
        {role: role.tag in ("h1", "main") for role in role_stats}
    )
    threshold = max(prose_totals.values()) / 2
    boilerplate: set[Role] = set()
    for role, stats in role_stats.items():
        has_article = (
            landmark_counts[role] or role.tag == "article" and not stats.repeats
        )
        if (
            role.parent in boilerplate
            or role.is_furniture
            and not (has_article and prose_totals[role] > threshold)
        ):
            boilerplate.add(role)
    return boilerplate


def _find_main_content_region(
    role_stats: dict[Role, _ElementStats],
    boilerplate: set[Role],
    block_counts: Counter[Role],
) -> Role:
    """Return the innermost non-repeating container with most of the prose, or its enclosing ``article`` element."""
    record_roles: set[Role] = set()
    parents = {role.parent for role in role_stats}
    for role, stats in role_stats.items():
        if (
            role.parent in record_roles
            or stats.repeats
            and role in parents
            and role.tag not in TEXT_TAGS - {"li"}
        ):
            record_roles.add(role)

    def score_role(role: Role) -> float:
        prose = role_stats[role].prose - (1 - _FIXED_WEIGHT) * role_stats[role].fixed
        return (
            0.0
            if role in boilerplate
            else prose * (_RECORD_WEIGHT if role in record_roles else 1.0)
        )

    scores = _subtree_totals({role: score_role(role) for role in role_stats})
    block_totals = _subtree_totals({role: block_counts[role] for role in role_stats})
    region = root = next(iter(role_stats))
    for role, stats in role_stats.items():
        is_distinct = (
            role.is_named or role.tag in ("article", "main") or block_totals[role] > 1
        )
        is_container = is_distinct and role.tag not in TEXT_TAGS
        if (
            is_container
            and not stats.repeats
            and scores[role] >= _MAIN_CONTENT_RATIO * scores[root] > 0
        ):
            region = role
            if role.tag == "article":
                break
    return region


def _is_menu(stats: _ElementStats) -> bool:
    return stats.linked > _MENU_LINK_DENSITY * (stats.linked + stats.prose)


def _is_headline(block: Token, region: Role, boilerplate: set[Role]) -> bool:
    """Check whether the block is a mostly unlinked ``h1``, outside boilerplate or in the region's own header."""
    role = block.role
    if role.tag != "h1" or block.linked > block.prose:
        return False
    while role in boilerplate:
        role = role.parent
    return role is block.role or role is region and region.parent is not None
