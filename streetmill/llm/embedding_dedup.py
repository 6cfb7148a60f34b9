"""Exact search for near-duplicate embeddings, comparing tiles of vectors along their principal axes.

Identical vectors are deduplicated first. The distinct vectors are sorted along a space-filling curve over their
leading coordinates and split into tiles of bounded size, even for large labels or clusters of near-duplicates. A
bounding box tree selects the tile pairs that could contain a link (a pair of similar vectors), and a vector is
shuffled to a candidate tile only if it is itself close to that tile's box. Each task compares two tiles
(``principal_axes``) and emits each vector's link count and first connected vector instead of individual pairs.

Pruning efficiency depends on the data. For vectors distributed uniformly over all directions, the boxes prune little
until a label has hundreds of tiles, and early termination within tiles provides most of the savings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    mode,
    size,
    struct,
    when,
    xxhash64,
)

from streetmill.llm.corpus import (
    freeing_shuffles,
    deduplicate_by_key,
    exclude_documents,
)
from streetmill.llm.principal_axes import TOLERANCE, CosineMatcher, PrincipalAxes
from streetmill.llm.texts import binary_array
from streetmill.llm.vectors import is_valid_embedding
from streetmill.operators.columns import quoted
from streetmill.operators.components import connected_components, merge_components
from streetmill.operators.ordering import with_ordinal
from streetmill.operators.sizing import broadcast_if_small
from streetmill.operators.skew import salted_join
from streetmill.sources.scratch import materialize, materialize_with_metrics

_BOUNDING_BOX_DIMS = 16
_FAN_OUT = 16


def group_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    label: str | None = "label",
    tile_rows: int = 8_192,
) -> DataFrame:
    """Return each ``vec_id`` with ``n_links``, ``component_id`` and ``kept`` (true for a component's smallest ID).

    Two vectors are linked if they have the same ``label`` and length, and the double-precision cosine similarity of
    their ``embedding`` values is at least ``threshold``; identical vectors are always linked. Without a label column,
    all vectors are compared. Each connected component is identified by its smallest ID. All links are found regardless
    of ``tile_rows``.

    A vector has no links if its label is null, or if it is null, empty, zero or contains a null or non-finite
    element. Rows are deduplicated with ``corpus.deduplicate_by_key``. Other columns are ignored, and empty input
    returns an empty result.
    """
    label_col = col(quoted(label)) if label else lit(0)
    group_key = struct(
        label_col.alias("label"), size("embedding").alias("length")
    ).alias("group")
    df = deduplicate_by_key(vectors, "vec_id", "embedding").select(
        col("vec_id").cast("bigint"), group_key, "embedding"
    )
    with freeing_shuffles(vectors.sparkSession):
        valid_groups = df.filter(_is_valid_vector()).groupBy("group", "embedding")
        distinct_vectors, metrics = materialize_with_metrics(
            valid_groups.agg(
                F.min("vec_id").alias("vec_id"), count("*").alias("copies")
            ).withColumn("content", _content_hash()),
            count=count("*"),
            length=mode("group.length"),
        )
        # Broadcast a plain array so that executors without this package installed can unpickle it.
        axes = vectors.sparkSession.sparkContext.broadcast(
            PrincipalAxes.fit(distinct_vectors, metrics["length"] or 0).matrix
        )
        tiled = _assign_tiles(distinct_vectors.drop("content"), axes, tile_rows)
        pairs = find_candidate_tile_pairs(
            tiled, -(-metrics["count"] // tile_rows), threshold
        )
        linked = materialize(_compare_tile_pairs(tiled, pairs, axes, threshold))

    components = connected_components(
        linked.select("vec_id", "first_id")
    ).withColumnRenamed("vertex", "vec_id")
    link_stats = (
        linked.groupBy("vec_id")
        .agg(F.sum("links").alias("links"))
        .join(components, "vec_id")
    )
    stats_by_hash = distinct_vectors.join(link_stats, "vec_id", "left").selectExpr(
        "content",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, vec_id) AS component_id",
    )
    content_hashes = materialize(
        df.select("vec_id", when(_is_valid_vector(), _content_hash()).alias("content"))
    )
    members = salted_join(
        content_hashes,
        materialize(stats_by_hash.filter("n_links > 0")),
        ["content"],
        "left",
    )
    grouped = members.selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component_id, vec_id) AS component_id",
    )
    return grouped.withColumn("kept", col("vec_id") == col("component_id"))


def remove_similar_vectors(
    vectors: DataFrame, **options: float | str | None
) -> DataFrame:
    """Keep the row with the smallest ID in each ``group_similar_vectors`` component, preserving all columns."""
    duplicates = group_similar_vectors(vectors, **options).filter("NOT kept")
    return exclude_documents(
        deduplicate_by_key(vectors, "vec_id", "embedding"),
        duplicates.select("vec_id"),
        "vec_id",
    )


def find_candidate_tile_pairs(
    tiled: DataFrame, tile_count: int, threshold: float
) -> DataFrame:
    """Find tile pairs (``a``, ``b``) per ``group`` whose bounding boxes, ``in_a`` and ``in_b``, could contain a link.

    Each box bounds a tile's ``lead`` coordinates. Adjacent boxes are merged into a tree with one root per group, and
    the search descends only into pairs of boxes that are close enough to meet the threshold.
    """

    def merge_boxes(boxes: DataFrame) -> DataFrame:
        agg_fns = {"low": F.min, "high": F.max}
        bounds = (
            (name, [agg_fn(col(name)[axis]) for axis in range(_BOUNDING_BOX_DIMS)])
            for name, agg_fn in agg_fns.items()
        )
        return boxes.groupBy("group", "box").agg(
            *(array(values).alias(name) for name, values in bounds)
        )

    parent = expr(f"box div {_FAN_OUT}")
    levels = [
        materialize(
            merge_boxes(
                tiled.selectExpr("group", "tile AS box", "lead AS low", "lead AS high")
            )
        )
    ]
    while _FAN_OUT ** (len(levels) - 1) < max(2, tile_count):
        levels.append(merge_boxes(levels[-1].withColumn("box", parent)))

    pairs = levels.pop().selectExpr(
        "group", "struct(box) AS in_a", "struct(box) AS in_b"
    )
    box_ids = {side: col(f"in_{side}.box") for side in "ab"}
    for boxes in reversed(levels):
        pairs = pairs.withColumns(box_ids).drop("in_a", "in_b").hint("rebalance")
        for side in "ab":
            children = boxes.select(
                "group",
                parent.alias(side),
                struct("box", "low", "high").alias(f"in_{side}"),
            )
            pairs = pairs.join(children, ["group", side])
        pairs = pairs.filter("in_a.box <= in_b.box").filter(
            _may_meet_threshold("in_a.low", "in_a.high", "in_b", threshold)
        )
    return pairs.withColumns(box_ids)


def _may_meet_threshold(low: str, high: str, box: str, threshold: float) -> Column:
    """Check whether a unit vector bounded by ``low`` and ``high`` could be linked to one in ``box``."""
    gaps = (
        f"greatest({low}[{axis}] - {box}.high[{axis}], {box}.low[{axis}] - {high}[{axis}], 0)"
        for axis in range(_BOUNDING_BOX_DIMS)
    )
    return (
        1 - expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) / 2
        >= threshold - TOLERANCE
    )


def _is_valid_vector() -> Column:
    return col("group.label").isNotNull() & is_valid_embedding("embedding")


def _content_hash() -> Column:
    """Return a 128-bit hash of a vector and its group, used as a join key in place of the full embedding."""
    return struct(
        *(
            xxhash64(lit(half), "group", "embedding").alias(half)
            for half in ("high", "low")
        )
    )


def _assign_tiles(
    distinct_vectors: DataFrame, axes: Broadcast, tile_rows: int
) -> DataFrame:
    """Add the ``lead`` coordinates, their ``ordinal`` along a Z-order curve, and the ``tile`` index."""

    def compute_z_order(embeddings: pa.Array) -> pa.Array:
        leading_coords = PrincipalAxes(axes.value).coordinates(
            embeddings, _BOUNDING_BOX_DIMS
        )
        quantized = np.clip(128 * (leading_coords + 1), 0, 255).astype(np.uint8)
        interleaved = np.packbits(np.unpackbits(quantized[:, None], axis=1))
        z_values = binary_array(
            interleaved, _BOUNDING_BOX_DIMS * np.arange(len(leading_coords) + 1)
        ).cast(pa.binary())
        coord_lists = pa.FixedSizeListArray.from_arrays(
            leading_coords.astype(np.float32).ravel(), _BOUNDING_BOX_DIMS
        )
        return pa.StructArray.from_arrays(
            [coord_lists.cast(pa.list_(pa.float32())), z_values], ["lead", "curve"]
        )

    projected = distinct_vectors.withColumn(
        "place",
        arrow_udf(compute_z_order, "lead array<float>, curve binary")("embedding"),
    )
    numbered = with_ordinal(projected, ["group", "place.curve", "vec_id"])
    return numbered.selectExpr(
        *distinct_vectors.columns,
        "place.lead",
        "ordinal",
        f"ordinal div {tile_rows} AS tile",
    )


def _compare_tile_pairs(
    tiled: DataFrame, pairs: DataFrame, axes: Broadcast, threshold: float
) -> DataFrame:
    """Return ``links`` (counting duplicates) and the component root ``first_id`` per tile pair and linked ``vec_id``."""

    def compare_tiles(table: pa.Table) -> pa.Table:
        table = table.sort_by("ordinal")
        ids, copy_counts, tiles = (
            table[name].to_numpy() for name in ("vec_id", "copies", "tile")
        )
        left_rows, right_rows = (
            range(*np.searchsorted(tiles, table[side][0].as_py() + np.arange(2)))
            for side in "ab"
        )
        matcher = CosineMatcher(
            table["embedding"].combine_chunks(), PrincipalAxes(axes.value), threshold
        )
        link_counts, roots = _count_links(matcher, left_rows, right_rows, copy_counts)
        return pa.table(
            {"vec_id": ids, "links": link_counts, "first_id": ids[roots]}
        ).filter(link_counts > 0)

    sides_expr = "inline(array_distinct(array(struct(a AS tile, in_b AS other), struct(b AS tile, in_a AS other))))"
    replicated = tiled.join(
        broadcast_if_small(
            materialize(pairs.selectExpr("group", "a", "b", sides_expr))
        ),
        ["group", "tile"],
    )
    candidates = replicated.filter(
        _may_meet_threshold("lead", "lead", "other", threshold)
    )
    by_tile_pair = candidates.drop("lead", "other").groupBy("group", "a", "b")
    return by_tile_pair.applyInArrow(
        compare_tiles, "vec_id bigint, links bigint, first_id bigint"
    )


def _count_links(
    matcher: CosineMatcher, left_rows: range, right_rows: range, copy_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's link count to the other tile and its component's first row. The tiles may be the same."""
    link_counts = np.zeros_like(copy_counts)
    roots = np.arange(len(copy_counts))
    if matcher.all_linked():
        link_counts[left_rows], link_counts[right_rows] = (
            copy_counts[right_rows].sum(),
            copy_counts[left_rows].sum(),
        )
        return link_counts - copy_counts * (left_rows == right_rows), np.zeros_like(
            roots
        )
    for a, b, is_linked in matcher.links(left_rows, right_rows):
        weights = is_linked.astype(np.float64)
        link_counts[a] += (weights @ copy_counts[b]).astype(np.int64)
        link_counts[b] += (copy_counts[a] @ weights).astype(np.int64)
        # Merging one link per row per iteration connects dense clusters quickly without enumerating all pairs.
        while (is_new := is_linked & (roots[a, None] != roots[b])).any():
            row_mask = is_new.any(axis=1)
            col_mask = is_new.any(axis=0)
            endpoints = [a[row_mask], a[is_new.argmax(axis=0)[col_mask]]], [
                b[is_new.argmax(axis=1)[row_mask]],
                b[col_mask],
            ]
            roots = merge_components(roots, *map(np.concatenate, endpoints))
    return link_counts, roots
