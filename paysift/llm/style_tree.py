"""Main text extraction from web pages using site style trees (Yi, Liu and Li, KDD 2003).

The pages of a host are merged into one tree, in which a node represents all elements with the same
path. Boilerplate has the same children and text across pages, whereas articles vary in both. The
entropy of this variation gives each node a presentation importance and a content importance.
Low-importance subtrees are pruned from every page.

Comments and rotating ads vary like articles, so importance is also weighted by two markup signals:
the fraction of text outside links, and the node's ``credit`` in the page outline.

The tree is a DataFrame of nodes built by aggregation, so no task has to collect an entire host.
Pages with the same layout share one keep mask, and only these masks are joined back to the pages.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paysift.llm.execution import map_texts
from paysift.llm.page_outline import Node, parse_outline
from paysift.operators.joins import salted_join
from paysift.runtime import fits_broadcast, materialize

ATTENUATION = 0.9
"""Decay factor, applied once per style, for the share of a node's importance from its children."""

MAX_PRESENTATION_SHARE = 0.25
REPEATED_TEXT = 0.1
"""Importance of text that appears on every page. Nonzero, as a site may contain only duplicates."""

_HOST = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)"
_PROFILE_SCHEMA = """struct<layout long, nodes array<struct<path long, parent int, credit double>>,
    features array<struct<node int, feature int, size int, linked int>>>"""
_BLOCKS_SCHEMA = "struct<layout long, blocks array<struct<node int, text string>>>"


def extract_main_text(pages: DataFrame, min_importance: float = 0.3) -> DataFrame:
    """Remove boilerplate and return ``page_id``, ``url`` and ``text`` for each input row.

    Character references are decoded, whitespace is collapsed, and the remaining blocks are joined
    with spaces in document order. A subtree is pruned if its importance, relative to the page's
    most varied content, is below ``min_importance``, unless it contains most of the page's
    important text.

    Null, empty and textless HTML produce an empty string, and malformed markup is parsed on a
    best-effort basis. A page without a host is treated as its own site. A site with only one
    distinct page has no template to learn, so only the markup signals apply. Rows with null or
    duplicate ids are preserved. Empty input returns no rows.
    """
    pages = pages.select("page_id", "url", "html", _site_key().alias("site"))
    profile = map_texts(lambda: _profile_page, F.col("html"), _PROFILE_SCHEMA)
    profiles = materialize(
        pages.select("site", profile.alias("page")).select("site", "page.*")
    )
    keep_masks = materialize(
        _prune_layouts(profiles, _build_style_tree(profiles), min_importance)
    )

    blocks = map_texts(lambda: _extract_blocks, F.col("html"), _BLOCKS_SCHEMA)
    parsed = pages.withColumn("page", blocks).select("page_id", "url", "site", "page.*")
    estimated_bytes = keep_masks.agg(F.sum(F.size("kept") + 64)).first()[0] or 0
    if fits_broadcast(estimated_bytes, row_bytes=1):
        joined = parsed.join(F.broadcast(keep_masks), ["site", "layout"], "left")
    else:
        joined = salted_join(parsed, keep_masks, ["site", "layout"], like=profiles)
    text_expr = (
        "array_join(filter(blocks, block -> kept[block.node]).text, ' ') AS text"
    )
    return joined.selectExpr("page_id", "url", text_expr)


def _site_key() -> Column:
    host = F.lower(F.regexp_extract("url", _HOST, 1))
    return F.when(host != "", F.xxhash64(host)).otherwise(F.xxhash64(F.lit(0), "html"))


def _build_style_tree(profiles: DataFrame) -> DataFrame:
    """Aggregate page profiles into a style tree with one row per ``site`` and ``path``.

    A feature is a child sequence (with ``size`` 0) or a text block. For a node on ``m`` pages,
    ``presentation`` is the base-``m`` entropy of its sequences. A block that appears on ``c`` of
    those pages has entropy ``log c / log m``, and ``content`` is 1 minus the mean block entropy.
    """
    features = profiles.selectExpr("site", "nodes.path AS paths", "inline(features)")
    return (
        features.groupBy("site", F.expr("paths[node]").alias("path"), "feature", "size")
        .agg(F.count("*").alias("pages"), F.sum("linked").alias("linked"))
        .groupBy("site", "path")
        .agg(
            F.expr("sum(pages) FILTER (WHERE size = 0) AS m"),
            F.expr("count_if(size = 0) AS styles"),
            F.expr("sum(pages * ln(pages)) FILTER (WHERE size = 0) AS style_logs"),
            F.expr("try_divide(sum(size * ln(pages)), sum(size)) AS block_log"),
            F.expr("sum(size * pages) AS chars"),
            F.expr("sum(linked) AS linked"),
        )
        .selectExpr(
            "site",
            "path",
            "styles",
            "round(IF(m > 1, 1 - style_logs / m / ln(m), 0), 9) AS presentation",
            "round(IF(m > 1, 1 - coalesce(block_log, 0) / ln(m), 1), 9) AS content",
            "chars / m AS chars",
            "1 - coalesce(try_divide(linked, chars), 0) AS unlinked",
        )
    )


def _prune_layouts(
    profiles: DataFrame, tree: DataFrame, min_importance: float
) -> DataFrame:
    """Compute the per-node keep mask, ``kept``, for each ``site`` and ``layout``."""

    @F.arrow_udf("array<boolean>")
    def prune(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for layouts in batches:
            keep_masks = [
                compute_keep_mask(nodes.as_py(), min_importance) for nodes in layouts
            ]
            yield pa.array(keep_masks, pa.list_(pa.bool_()))

    layout_nodes = materialize(
        profiles.select("site", "layout", "nodes")
        .distinct()
        .selectExpr("site", "layout", "posexplode(nodes) AS (number, node)")
        .select("site", "layout", "number", "node.*")
    )
    node_stats = (
        "struct(number, parent, credit, styles, presentation, content, chars, unlinked)"
    )
    return (
        salted_join(layout_nodes, tree, ["site", "path"], "inner")
        .groupBy("site", "layout")
        .agg(F.sort_array(F.collect_list(F.expr(node_stats))).alias("nodes"))
        .select("site", "layout", prune("nodes").alias("kept"))
    )


def compute_keep_mask(nodes: list[dict], min_importance: float) -> list[bool]:
    """Return whether to keep the text of each node in a layout.

    Importance is aggregated bottom-up, then subtrees are pruned top-down. Parents must precede
    their children in ``nodes``.
    """
    diversity = [
        REPEATED_TEXT + (1 - REPEATED_TEXT) * node["content"] for node in nodes
    ]
    pairs = list(zip(nodes, diversity, strict=True))
    max_score = (
        max(
            (score * node["credit"] for node, score in pairs if node["chars"]),
            default=0,
        )
        or 1
    )
    content_scores = [
        min(score / max_score, 1) * node["unlinked"] * node["credit"]
        for node, score in pairs
    ]
    chars = [node["chars"] for node in nodes]
    node_mass = [
        score * size for score, size in zip(content_scores, chars, strict=True)
    ]
    subtree_mass = node_mass.copy()
    for i in range(len(nodes) - 1, 0, -1):
        chars[nodes[i]["parent"]] += chars[i]
        subtree_mass[nodes[i]["parent"]] += subtree_mass[i]

    def should_keep(importance: float, mass: float) -> bool:
        return importance >= min_importance or 2 * mass > subtree_mass[0]

    subtree_mask = []
    for i, node in enumerate(nodes):
        weight = min(1 - ATTENUATION ** node["styles"], MAX_PRESENTATION_SHARE)
        composite = weight * node["presentation"] + (1 - weight) * subtree_mass[i] / (
            chars[i] or 1
        )
        is_important = should_keep(composite, subtree_mass[i])
        subtree_mask.append(i == 0 or (subtree_mask[node["parent"]] and is_important))
    return [
        keep and should_keep(*stats)
        for keep, *stats in zip(subtree_mask, content_scores, node_mass, strict=True)
    ]


def _hash(text: str, bits: int, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> (65 - bits)


def _hash_layout(nodes: list[Node]) -> tuple[int, list[tuple[int, int, float]]]:
    """Return a page's layout hash and each node's path hash, parent and credit."""
    descriptors = []
    for node in nodes:
        parent_hash = descriptors[node.parent][0] if descriptors else 0
        descriptors.append(
            (_hash(node.name, 64, parent_hash), node.parent, node.credit)
        )
    return _hash(repr(descriptors), 64), descriptors


def _profile_page(html: bytes) -> tuple:
    nodes, blocks = parse_outline(html)
    styles = [
        (i, _hash(" ".join(node.style), 32), 0, 0) for i, node in enumerate(nodes)
    ]
    texts = {
        (node, _hash(text, 32), len(text)): link_chars
        for node, text, link_chars in blocks
    }
    return *_hash_layout(nodes), styles + [
        (*feature, link_chars) for feature, link_chars in texts.items()
    ]


def _extract_blocks(html: bytes) -> tuple:
    nodes, blocks = parse_outline(html)
    return _hash_layout(nodes)[0], [(block.node, block.text) for block in blocks]
