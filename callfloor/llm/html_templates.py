"""Infer each host's page template from equivalence classes of tokens (Arasu and Garcia-Molina, SIGMOD 2003)."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfloor.llm.html_pages import Role, Token, tokenize_page
from callfloor.llm.tasks import map_texts
from callfloor.operators.core.joins import Lookup
from callfloor.sources.scratch import stage_table

_EQUIVALENCE_CLASS_COLUMNS = ["host", "support", "total", "vector"]
_SPLIT_POINT_TYPE = pa.struct({"host": pa.string(), "token": pa.int64()})
_TOKENS_TYPE = pa.list_(
    pa.struct(
        {
            "token": pa.int64(),
            "element": pa.int64(),
            "is_first": pa.bool_(),
            "prose": pa.int32(),
            "linked": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class TemplateSettings:
    """Minimum support, as a count and a fraction of a host's pages, for a tag or text to be part of its template.

    ``min_share`` also limits a template's size to ``1 / min_share`` times the host's average token count per page.
    """

    min_pages: int = 2
    min_share: float = 0.1
    min_text_pages: int = 3
    min_text_share: float = 0.5


def infer_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Infer each host's template tokens from the ``host`` and ``html`` columns.

    Pages are deduplicated by their prose, so a copied article is never mistaken for template text.
    Tokens that occur equally often on every page of a host form an equivalence class. A class is split wherever its
    tokens are out of order on some page, or overlap another class without nesting. The template consists of the
    frequent elements and the texts that still share a class with a tag after splitting. Everything else is a slot.

    Each row has the ``token``, its parent ``element`` if it is text, the number of pages containing it
    (``support``), its ``total`` occurrence count, its class's occurrence ``vector``, and its character counts
    outside links (``prose``) and inside them (``linked``).
    """
    schema = "array<struct<token: long, element: long, is_first: boolean, prose: int, linked: int>>"
    parsed_df = pages.select(
        "host",
        map_texts("html", _token_sequences, f"page long, tokens {schema}").alias(
            "read"
        ),
    )
    deduplicated_df = (
        parsed_df.select("host", "read.*")
        .groupBy("page", "host")
        .agg(F.min("tokens").alias("tokens"))
    )
    sequences_df = stage_table(deduplicated_df)
    classes_df = stage_table(_equivalence_classes(sequences_df, settings))
    segment_id = F.count("is_cut").over(
        Window.partitionBy(*_EQUIVALENCE_CLASS_COLUMNS).orderBy("position", "token")
    )
    has_tag = F.bool_or(F.col("element").isNull()).over(
        Window.partitionBy(*_EQUIVALENCE_CLASS_COLUMNS, "part")
    )
    min_text_support = F.greatest(
        F.lit(settings.min_text_pages), settings.min_text_share * F.col("pages")
    )
    is_frequent = F.col("support") >= min_text_support
    return (
        classes_df.join(
            _find_split_points(sequences_df, classes_df), ["host", "token"], "left"
        )
        .withColumn("part", segment_id)
        .withColumn("has_tag", has_tag)
        .filter(
            F.when(F.col("element").isNull(), F.col("token") >= 0).otherwise(
                F.col("has_tag") & is_frequent
            )
        )
        .select(
            "host", "token", "element", "support", "total", "vector", "prose", "linked"
        )
    )


def find_invalid_boundaries(
    tokens: Iterable[int], classes: Sequence[Sequence[int]]
) -> set[int]:
    """Return the tokens before which classes must be split to be ordered and properly nested on one page.

    On a valid page, classes nest like brackets: an inner class ends before the outer class continues.
    """
    successor = {
        token: next_token
        for members in classes
        for token, next_token in zip(members, [*members[1:], None])
    }
    start_tokens = {members[0] for members in classes}
    expected_stack: list[int] = []
    split_points: set[int] = set()
    for token in tokens:
        if token not in successor:
            continue
        if token in expected_stack:
            while (expected_token := expected_stack.pop()) != token:
                split_points.add(expected_token)
        elif token not in start_tokens:
            split_points.add(token)
        if successor[token] in expected_stack:
            split_points.add(successor[token])
        elif successor[token] is not None:
            expected_stack.append(successor[token])
    return split_points.union(expected_stack)


def _token_sequences(pages: Sequence[bytes]) -> pa.Array:
    sequences, content_hashes = [], []
    for html in pages:
        tokens = tokenize_page(html.decode(errors="replace"))
        content_hashes.append(_content_hash(tokens))
        first_seen = {token.token: token for token in reversed(tokens)}
        sequences.append(
            [
                (
                    t.token,
                    t.role.token if t.text else None,
                    first_seen[t.token] is t,
                    t.prose,
                    t.linked,
                )
                for t in tokens
            ]
        )
    columns = [pa.array(content_hashes, pa.int64()), pa.array(sequences, _TOKENS_TYPE)]
    return pa.StructArray.from_arrays(columns, ["page", "tokens"])


def _content_hash(tokens: list[Token]) -> int:
    """Hash a page's text for deduplication, excluding boilerplate and link-heavy blocks unless no others remain."""
    boilerplate: set[Role] = set()
    for token in tokens:
        if token.role.is_furniture or token.role.parent in boilerplate:
            boilerplate.add(token.role)
    blocks = [token for token in tokens if token.text]
    prose = [
        token
        for token in blocks
        if token.role not in boilerplate and token.prose > token.linked
    ]
    return (
        xxhash.xxh3_64_intdigest(
            "\n".join(token.text for token in prose or blocks).encode(errors="replace")
        )
        >> 1
    )


def _equivalence_classes(
    sequences_df: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return each host's frequent tokens. Tokens that match on ``_EQUIVALENCE_CLASS_COLUMNS`` are equivalent.

    Occurrence vectors are never materialized. Each is represented by its dot product with the page hashes, which
    is partially aggregated before the shuffle, so a host may have any number of pages.
    """
    page_counts_df = stage_table(
        sequences_df.groupBy("host").agg(F.count("*").alias("pages"))
    )
    token_stats_df = (
        sequences_df.select(
            "host", "page", F.posexplode("tokens").alias("position", "found")
        )
        .select("host", "page", "position", "found.*")
        .groupBy("host", "token", "element")
        .agg(
            F.count_if("is_first").alias("support"),
            F.count("*").alias("total"),
            F.sum(F.hash("page")).alias("vector"),
            F.sum(F.when(F.col("is_first"), F.col("position"))).alias("position"),
            F.sum("prose").alias("prose"),
            F.sum("linked").alias("linked"),
        )
        .filter(F.col("support") >= settings.min_pages)
    )
    joined_df = Lookup.measured(page_counts_df, ["host"]).attach(
        token_stats_df, "token", how="inner"
    )
    return joined_df.filter(F.col("support") >= settings.min_share * F.col("pages"))


def _find_split_points(sequences_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Return the tokens at which a class violates ordering or nesting on any page of its host."""

    def find_batch_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split_points = set()
            for host, tokens, host_classes in zip(*batch.columns):
                members = [
                    class_tokens.tolist()
                    for class_tokens in host_classes.values.to_numpy(
                        zero_copy_only=False
                    )
                ]
                split_points.update(
                    (host.as_py(), token)
                    for token in find_invalid_boundaries(
                        tokens.values.to_numpy().tolist(), members
                    )
                )
            yield pa.RecordBatch.from_struct_array(
                pa.array(split_points, _SPLIT_POINT_TYPE)
            )

    sorted_tokens = F.sort_array(F.collect_list(F.struct("position", "token")))["token"]
    members_df = classes_df.groupBy(*_EQUIVALENCE_CLASS_COLUMNS).agg(
        sorted_tokens.alias("members")
    )
    host_classes_df = stage_table(
        members_df.groupBy("host").agg(F.collect_list("members").alias("classes"))
    )
    tokens_df = sequences_df.select("host", "page", "tokens.token")
    joined_df = Lookup.measured(host_classes_df, ["host"]).attach(
        tokens_df, "page", how="inner"
    )
    splits_df = joined_df.select("host", "token", "classes").mapInArrow(
        find_batch_splits, "host string, token long"
    )
    return splits_df.distinct().withColumn("is_cut", F.lit(True))
