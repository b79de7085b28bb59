"""The item-group tree: full ancestry paths and roll-ups to every ancestor.

Paths are walked with a recursive common table expression, so Spark iterates
the parent joins itself; each step extends every open chain by one level and
stops a chain at a root, at a broken link or before it revisits a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.operators.dimensions import GROUP_TYPE, ITEM_TYPE, unique_masters
from unitledger.operators.joins import broadcast_bounded

_WALK = """
WITH RECURSIVE walk(code, at_code, parent_code, codes, names) AS (
    SELECT code, code, parent_code, array(code), array(coalesce(name, ''))
    FROM {groups}
    UNION ALL
    SELECT w.code, g.code, g.parent_code, array_append(w.codes, g.code),
           array_append(w.names, coalesce(g.name, ''))
    FROM walk w JOIN {groups} g ON g.code = w.parent_code
    WHERE w.parent_code <> 0 AND NOT array_contains(w.codes, g.code)
)
SELECT code, at_code, parent_code, codes, names FROM walk
"""


def group_ancestry(masters: DataFrame, with_path_codes: bool = False) -> DataFrame:
    """Each item group's path up to its top-level group, with broken and circular chains flagged.

    status is ``ok`` when a root (parent code 0) is reached, ``cycle`` when the
    next parent is a group already on the path, ``broken`` otherwise (NULL,
    missing or non-group parent). root_code, depth and path (names from root to
    group joined by `` > ``) are set only for ``ok``.
    """
    groups = unique_masters(masters).where(F.col("master_type") == GROUP_TYPE).select(
        "code", "name", "parent_code"
    )
    spark = masters.sparkSession
    steps = spark.sql(_WALK, groups=groups)
    # The longest chain of each group is where its walk ended.
    ends = steps.groupBy("code").agg(
        F.max_by(F.struct("at_code", "parent_code", "codes", "names"), F.size("codes")).alias("_end")
    )
    group_codes = groups.select(F.col("code").alias("_gcode"))
    ended = ends.join(broadcast_bounded(group_codes, masters), F.col("_end.parent_code") == F.col("_gcode"), "left")
    parent = F.col("_end.parent_code")
    status = (
        F.when(parent == 0, F.lit("ok"))
        .when(F.col("_gcode").isNotNull() & F.array_contains(F.col("_end.codes"), parent), F.lit("cycle"))
        .otherwise(F.lit("broken"))
    )
    ok = status == "ok"
    columns = [
        "code",
        status.alias("status"),
        F.when(ok, F.col("_end.at_code")).alias("root_code"),
        F.when(ok, F.size("_end.codes") - 1).cast("int").alias("depth"),
        F.when(ok, F.array_join(F.reverse(F.col("_end.names")), " > ")).alias("path"),
    ]
    if with_path_codes:
        columns.append(F.when(ok, F.reverse(F.col("_end.codes"))).alias("path_codes"))
    return ended.select(*columns)


def stock_by_ancestor_group(movements: DataFrame, masters: DataFrame) -> DataFrame:
    """Net stock and movement counts per group including everything beneath it.

    The ledger is first reduced to one row per item code (partial aggregation,
    no shuffle of raw rows beyond that), then each item's totals are credited
    to every group on its parent's ancestry path.
    """
    per_item = movements.groupBy("item_code").agg(
        F.sum("qty").alias("_net"), F.count(F.lit(1)).alias("_rows")
    )
    items = unique_masters(masters).where(F.col("master_type") == ITEM_TYPE).select(
        F.col("code").alias("_item"), F.col("parent_code").alias("_group")
    )
    ancestry = group_ancestry(masters, with_path_codes=True)
    ok = ancestry.where(F.col("status") == "ok")
    credited = (
        per_item.join(items, per_item.item_code == items._item)
        .join(ok.select(F.col("code").alias("_group"), "path_codes"), "_group")
        .select(F.explode("path_codes").alias("code"), "_net", "_rows")
        .groupBy("code")
        .agg(F.sum("_net").alias("_net"), F.sum("_rows").alias("_rows"))
    )
    names = unique_masters(masters).select("code", "name")
    return (
        ok.select("code", "depth")
        .join(names, "code", "left")
        .join(credited, "code", "left")
        .select(
            "code",
            "name",
            "depth",
            F.col("_net").cast("decimal(28,3)").alias("net_qty"),
            F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("movement_count"),
        )
    )
