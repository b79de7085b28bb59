"""The master dimension: names, group hierarchy and the flattened item lookup.

Masters and aliases are dimension tables. Every join against the ledger is a
plain left equi-join, so Spark chooses a broadcast hash join from the size
estimate of these small tables and falls back to a sort-merge join if they
ever outgrow the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitledger.functions.text import clean_serial
from unitledger.operators.joins import MAX_BROADCAST_ROWS, broadcast_bounded
from unitledger.session import shared_folder

GROUP_TYPE = 5
ITEM_TYPE = 6
NAME_COLUMNS = ["item_name", "location", "item_group", "parent_group", "alt_group"]


def master_code_conflicts(masters: DataFrame) -> DataFrame:
    """Codes held by two or more master rows, with their (non-NULL, sorted) names."""
    return (
        masters.groupBy("code")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("copies") > 1)
    )


def unique_masters(masters: DataFrame) -> DataFrame:
    """Masters, failing the query at run time if any code is held twice.

    A repeated code would make every name lookup ambiguous and silently
    double the ledger rows that join to it, so the reports stop instead. The
    check runs as a scalar subquery inside the same plan, not as a separate
    action on the driver.
    """
    repeated = master_code_conflicts(masters).select(F.count(F.lit(1))).scalar()
    guard = F.when(repeated > 0, F.raise_error(F.lit("masters holds a code more than once")))
    return masters.withColumn("code", F.coalesce(guard.cast("bigint"), F.col("code")))


def group_masters(masters: DataFrame) -> DataFrame:
    """Item-group rows of the master dimension."""
    return masters.where(F.col("master_type") == GROUP_TYPE)


def primary_names(aliases: DataFrame) -> DataFrame:
    """One primary name per code: the smallest non-NULL kind-1 name, as stored."""
    return aliases.where(F.col("name_kind") == 1).groupBy("code").agg(F.min("name").alias("name"))


def group_hierarchy(masters: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each item group with its parent-group name one level up and its alternate group.

    A root (parent code 0) names itself; otherwise the parent's primary name is
    used, NULL when it has none. The alternate group is the primary name of the
    override code, falling back to the parent group.
    """
    names = primary_names(aliases)
    parent = names.select(F.col("code").alias("p_code"), F.col("name").alias("p_name"))
    alt = names.select(F.col("code").alias("a_code"), F.col("name").alias("a_name"))
    groups = group_masters(unique_masters(masters))
    parent_group = F.when(F.col("parent_code") == 0, F.col("name")).otherwise(F.col("p_name"))
    return (
        groups.join(parent, groups.parent_code == parent.p_code, "left")
        .join(alt, groups.alt_group_code == alt.a_code, "left")
        .select(
            "code",
            "name",
            parent_group.alias("parent_group"),
            F.coalesce(F.col("a_name"), parent_group).alias("alt_group"),
        )
    )


def code_dimension(masters: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per master code of any type: its name, its parent's name and the parent's group names.

    This flattens the item side of the lookups once, so the ledger joins the
    dimension a single time for all four item-related names.
    """
    checked = unique_masters(masters)
    parent = checked.select(F.col("code").alias("g_code"), F.col("name").alias("item_group"))
    hierarchy = group_hierarchy(masters, aliases).select(
        F.col("code").alias("h_code"), "parent_group", "alt_group"
    )
    return (
        checked.join(parent, checked.parent_code == parent.g_code, "left")
        .join(hierarchy, checked.parent_code == hierarchy.h_code, "left")
        .select(
            "code",
            "master_type",
            F.col("name").alias("item_name"),
            "item_group",
            "parent_group",
            "alt_group",
        )
    )


def item_dimension(masters: DataFrame, aliases: DataFrame) -> DataFrame:
    """Flattened item dimension: type-6 masters with group, parent-group and alternate names."""
    return (
        code_dimension(masters, aliases)
        .where(F.col("master_type") == ITEM_TYPE)
        .select("code", "item_name", "item_group", "parent_group", "alt_group")
    )


def location_names(masters: DataFrame) -> DataFrame:
    return unique_masters(masters).select(F.col("code").alias("l_code"), F.col("name").alias("location"))


def attach_names(m: DataFrame, masters: DataFrame, aliases: DataFrame) -> DataFrame:
    """Left-join the five names onto movement rows; the row count is kept.

    Both lookups hold one row per master code, so the masters row count bounds
    them and decides whether they are broadcast.
    """
    items = code_dimension(masters, aliases).select(
        F.col("code").alias("i_code"), "item_name", "item_group", "parent_group", "alt_group"
    )
    items = broadcast_bounded(items, masters)
    locations = broadcast_bounded(location_names(masters), masters)
    return (
        m.join(items, m.item_code == items.i_code, "left")
        .join(locations, m.location_code == locations.l_code, "left")
        .drop("i_code", "l_code")
    )


def enrich_movements(movements: DataFrame, masters: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every ledger row with its cleaned serial and the five names attached."""
    trimmed = movements.withColumn("serial_no", clean_serial(F.col("serial_no")))
    return attach_names(trimmed, masters, aliases).select(
        "movement_id", "serial_no", *NAME_COLUMNS, "moved_at", "voucher_type", "qty", "tag"
    )



class NameCodec:
    """Carries the five names through per-serial aggregates as integer ranks.

    Every name a lookup can return gets its position in binary (code point)
    order. The largest name of a serial is then the name with the largest
    rank, so the per-serial aggregates take ``max`` over integers: they stay in
    Spark's code-generated hash aggregation and keep shuffled rows narrow. The
    ranks become names again after the aggregate, over one row per serial.

    The lookup tables hold one row per master code and at most five names per
    master, so the masters row count bounds them. When that bound is within
    the broadcast limit they are checkpointed for this one report, so a later
    report sees the masters of its own time, and broadcast; otherwise names are carried as plain strings through ordinary joins.
    """

    def __init__(self, masters: DataFrame, aliases: DataFrame, max_rows: int = MAX_BROADCAST_ROWS):
        self.masters = masters
        self.aliases = aliases
        self.encoded = masters.count() <= max_rows
        if not self.encoded:
            return
        shared_folder(masters.sparkSession)
        dims = code_dimension(masters, aliases).checkpoint()
        names = (
            dims.select(F.explode(F.array("item_name", "item_group", "parent_group", "alt_group")).alias("name"))
            .where(F.col("name").isNotNull())
            .distinct()
        )
        # Bounded by five names per master row (checked above), so one ordered window is fine.
        dictionary = names.select("name", F.row_number().over(Window.orderBy("name")).alias("rank")).checkpoint()
        items = dims.select(F.col("code").alias("i_code"), "item_name", "item_group", "parent_group", "alt_group")
        for column in ["item_name", "item_group", "parent_group", "alt_group"]:
            items = self._encode(items, column, dictionary)
        locations = dims.select(F.col("code").alias("l_code"), F.col("item_name").alias("location"))
        self.dictionary = F.broadcast(dictionary)
        self.items = F.broadcast(items.checkpoint())
        self.locations = F.broadcast(self._encode(locations, "location", dictionary).checkpoint())

    @staticmethod
    def _encode(df: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
        ranks = F.broadcast(dictionary.select(F.col("name").alias("_name"), F.col("rank").alias("_rank")))
        joined = df.join(ranks, df[column] == ranks["_name"], "left")
        return joined.drop(column, "_name").withColumnRenamed("_rank", column)

    def attach(self, m: DataFrame) -> DataFrame:
        """Left-join the five names (or their ranks) onto movement rows; the row count is kept."""
        if not self.encoded:
            return attach_names(m, self.masters, self.aliases)
        return (
            m.join(self.items, m.item_code == self.items.i_code, "left")
            .join(self.locations, m.location_code == self.locations.l_code, "left")
            .drop("i_code", "l_code")
        )

    def decode(self, s: DataFrame) -> DataFrame:
        """Replace rank columns of a per-serial frame with the names they stand for."""
        if not self.encoded:
            return s
        for column in NAME_COLUMNS:
            if column in s.columns:
                names = self.dictionary.select(F.col("rank").alias("_rank"), F.col("name").alias("_name"))
                s = s.join(names, s[column] == names["_rank"], "left").drop(column, "_rank").withColumnRenamed(
                    "_name", column
                )
        return s
