"""Partition documents into equal-size shards with similar metadata, using a k-d tree split at weighted medians."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from findling.llm.arrays import lengths_to_offsets
from findling.llm.corpus import text_bytes, select_texts, unnest_columns, nest_columns
from findling.operators.joins import lookup_join, disable_broadcast
from findling.operators.positions import with_positions
from findling.runtime import materialize

TARGET_BYTES = 1 << 30

# A duplicate group is never split if its total size is at most this fraction of a shard, or that of the largest document.
_WHOLE_GROUP_FRACTION = 0.02


def plan_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    n_shards: int | None = None,
) -> DataFrame:
    """Assign the documents to ``n_shards`` shards, by default enough for about ``target_bytes`` each.

    A document's weight is its text's UTF-8 byte length plus one. Each tree node is split on the column in
    ``dimensions`` with the largest spread relative to the whole corpus: the range for numeric columns, and the
    distinct count otherwise. The split point is the exact weighted median, or the nearest quantile for an odd number
    of shards, computed for all nodes of a level by one distributed sort of the metadata. The texts are read once.

    Ties in a dimension are broken by the text's hash, so a heavily skewed value is split like any other.
    Duplicate texts take the coordinates of their first document, and only a large group spanning a split point is
    divided. Nulls and non-finite numbers sort first in every dimension.

    Returns one row per input row, including duplicates: ``doc_id``, ``size``, ``text_crc32``, a zero-based ``shard``,
    and ``slot``, its position in the shard by ``doc_id``. With fewer documents than shards, some shards stay empty.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "sharding needs a dimension, and a positive size or number of shards"
        )
    is_numeric = [
        isinstance(field.dataType, NumericType)
        for field in docs.select(*dimensions).schema
    ]
    coordinates = struct(
        *(
            _coordinate(name, is_numeric[axis]).alias(f"d{axis}")
            for axis, name in enumerate(dimensions)
        )
    )
    rows = materialize(
        select_texts(docs, place=coordinates).select(
            "doc_id", "place", xxhash64("text").alias("content"), *_digest_columns()
        )
    )
    n_bytes, max_doc_bytes = rows.selectExpr(
        "coalesce(sum(size), 1)", "coalesce(max(size), 1)"
    ).first()
    n_shards = n_shards or math.ceil(n_bytes / target_bytes)
    rows = _colocate_duplicates(
        rows, max(max_doc_bytes, _WHOLE_GROUP_FRACTION * n_bytes / n_shards)
    )

    merged = rows.groupBy("content", "member").agg(
        F.min("place").alias("place"), F.sum("size").alias("size")
    )
    # A node is identified by the id of its first shard.
    points = materialize(merged.withColumn("shard", lit(0)))
    n_leaves = {0: n_shards}
    root_widths = None
    while max(n_leaves.values(), default=1) > 1 and (
        nodes := _describe_nodes(points, is_numeric)
    ):
        root_widths = root_widths or [width or 1 for width in nodes[0].widths]
        splits, n_leaves = _choose_splits(
            nodes, n_leaves, root_widths, n_bytes / n_shards
        )
        points = materialize(
            _split(points, docs.sparkSession.createDataFrame(splits), is_numeric)
        )
    assigned = rows.join(
        disable_broadcast(points.select("content", "member", "shard")),
        ["content", "member"],
    )
    return _with_slots(
        materialize(assigned.select("doc_id", "size", "text_crc32", "shard"))
    )


def write_shards(
    docs: DataFrame, plan: DataFrame, folder: str, file_bytes: int = TARGET_BYTES
) -> None:
    """Write the documents as Parquet to a new ``folder``, partitioned by planned shard.

    A shard larger than ``file_bytes`` is written by several tasks, each producing one file for a range of its
    slots. Every file is sorted by ``doc_id``. Duplicate rows all go to the first shard planned for them.
    """
    join_keys = ["doc_id", "size", "text_crc32"]
    plan = materialize(plan)
    totals = (
        plan.groupBy("shard")
        .agg(F.sum("size").alias("n_bytes"))
        .toArrow()
        .sort_by("shard")
    )
    n_bytes = totals["n_bytes"].to_numpy()
    file_offsets = lengths_to_offsets((n_bytes + file_bytes - 1) // file_bytes)
    shard_starts = pa.table(
        {
            "shard": totals["shard"],
            "start": lengths_to_offsets(n_bytes)[:-1],
            "first_file": file_offsets[:-1],
        }
    )
    file_no = expr(f"int(first_file + (position - start) div {file_bytes})")
    file_assignments = (
        with_positions(plan, ["shard", "slot"], weight="size")
        .join(broadcast(docs.sparkSession.createDataFrame(shard_starts)), "shard")
        .groupBy(*join_keys)
        .agg(F.min("shard").alias("shard"), F.min(file_no).alias("file_no"))
    )
    assigned = (
        nest_columns(docs)
        .select("*", *_digest_columns())
        .join(disable_broadcast(file_assignments), join_keys)
    )
    by_file = assigned.repartitionById(max(2, int(file_offsets[-1])), "file_no")
    output = unnest_columns(by_file, text=col("text"), shard=col("shard"))
    output.sortWithinPartitions("shard", "doc_id").write.partitionBy("shard").parquet(
        folder
    )


def _digest_columns() -> list[Column]:
    checksum = coalesce(crc32(col("text").cast("binary")), lit(0))
    return [(text_bytes() + 1).alias("size"), checksum.alias("text_crc32")]


def _coordinate(name: str, is_numeric: bool) -> Column:
    if not is_numeric:
        return col(name).cast("string")
    value = col(name).cast("double")
    return when(F.abs(value) < math.inf, value)


def _colocate_duplicates(rows: DataFrame, max_group_bytes: float) -> DataFrame:
    """Give duplicate texts the same coordinates. Those in an oversized group stay separate points, keyed by ``member``."""
    totals = F.sum("size").alias("total"), count("*").alias("n_rows")
    groups = rows.groupBy("content").agg(
        F.min(struct("doc_id", "place")).alias("first"), *totals
    )
    joined = lookup_join(
        rows, groups.filter("n_rows > 1"), "content", spread_by="doc_id", how="left"
    )
    member = when(col("total") > max_group_bytes, col("doc_id")).otherwise(0)
    return joined.withColumn("place", coalesce("first.place", "place")).select(
        *rows.columns, member.alias("member")
    )


def _describe_nodes(points: DataFrame, is_numeric: list[bool]) -> list[Row]:
    """Collect the non-empty nodes in order, with their width in each dimension. There is at most one per shard."""
    width_exprs = (
        (
            f"max(place.d{axis}) / 2 - min(place.d{axis}) / 2"
            if numeric
            else f"approx_count_distinct(place.d{axis}) - 1"
        )
        for axis, numeric in enumerate(is_numeric)
    )
    clamped_widths = ", ".join(f"greatest({width}, 0D)" for width in width_exprs)
    return sorted(
        points.groupBy("shard")
        .agg(expr(f"array({clamped_widths}) AS widths"))
        .collect()
    )


def _choose_splits(
    nodes: list[Row],
    n_leaves: dict[int, int],
    root_widths: list[float],
    shard_bytes: float,
) -> tuple[pa.Table, dict[int, int]]:
    """Return each node's split axis, right child and target split offset, and the number of shards under each child.

    Split offsets are byte positions in the whole corpus, so a small error in one does not shift its descendants.
    """
    splits, child_leaves = [], {}
    for node in nodes:
        n_left = math.ceil(n_leaves[node.shard] / 2)
        right_child = node.shard + n_left if n_leaves[node.shard] > 1 else node.shard
        axis = max(
            range(len(root_widths)),
            key=lambda axis: node.widths[axis] / root_widths[axis],
        )
        splits.append(
            {
                "shard": node.shard,
                "axis": axis,
                "second": right_child,
                "goal": right_child * shard_bytes,
            }
        )
        child_leaves |= {right_child: n_leaves[node.shard] - n_left} | {
            node.shard: n_left
        }
    return pa.Table.from_pylist(splits), child_leaves


def _split(points: DataFrame, splits: DataFrame, is_numeric: list[bool]) -> DataFrame:
    """Move points whose byte midpoint is at or past their node's target split offset to its right child."""

    def get_axis_value(numeric: bool, data_type: str) -> Column:
        axes = (
            axis
            for axis, axis_is_numeric in enumerate(is_numeric)
            if axis_is_numeric == numeric
        )
        values = (when(col("axis") == axis, col(f"place.d{axis}")) for axis in axes)
        return coalesce(*values, lit(None).cast(data_type))

    sort_keys = ["number", "label", "content", "member"]
    keyed = points.join(broadcast(splits), "shard")
    keyed = keyed.withColumns(
        {
            "number": get_axis_value(True, "double"),
            "label": get_axis_value(False, "string"),
        }
    )
    right_points = with_positions(keyed, ["shard", *sort_keys], weight="size").filter(
        "position + size / 2 >= goal"
    )
    boundaries = right_points.groupBy("shard").agg(
        F.min(struct(*sort_keys)).alias("cut")
    )
    child = (
        when(struct(*sort_keys) >= col("cut"), col("second"))
        .otherwise(col("shard"))
        .cast("int")
    )
    return (
        keyed.join(broadcast(materialize(boundaries)), "shard", "left")
        .withColumn("shard", child)
        .select(*points.columns)
    )


def _with_slots(assigned: DataFrame) -> DataFrame:
    counts = assigned.groupBy("shard").count().toArrow().sort_by("shard")
    shard_starts = pa.table(
        {
            "shard": counts["shard"],
            "first": lengths_to_offsets(counts["count"].to_numpy())[:-1],
        }
    )
    numbered = with_positions(assigned, ["shard", "doc_id", "text_crc32"])
    joined = numbered.join(
        broadcast(assigned.sparkSession.createDataFrame(shard_starts)), "shard"
    )
    return joined.select(
        *assigned.columns, (col("position") - col("first")).alias("slot")
    )
