"""Follow units across the serials they carry: a serviced unit can come back as another one.

Links are followed by repeated doubling: each round joins every open way with the
way that starts where it ends, so a chain of n replacements takes about log2(n)
joins. Each round is checkpointed, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitledger.functions.text import canonical_serial
from unitledger.session import shared_folder


def clean_cards(cards: DataFrame) -> DataFrame:
    """Job cards with one spelling per serial; blank serials are NULL."""
    return cards.withColumns({name: canonical_serial(F.col(name)) for name in ("old_serial", "new_serial")})


def last_links(cards: DataFrame) -> DataFrame:
    """(serial_no, next_serial, link): each serial's last replacement; ``link`` orders replacements in time."""
    link = F.struct("sent_at", "job_id", "new_serial")
    last = cards.where("old_serial <> new_serial").groupBy(F.col("old_serial").alias("serial_no")).agg(F.max(link).alias("last"))
    return last.select("serial_no", F.col("last.new_serial").alias("next_serial"), F.struct("last.sent_at", "last.job_id").alias("link"))


def follow(links: DataFrame) -> DataFrame:
    """Where each serial's links lead: ``at`` after ``steps``, with the ``last`` link in time on the way.

    ``open`` stays true only for serials that lead into a circle. For those within
    it the rounds go on until ``last`` is the last link of the whole circle.
    """
    linked = links.select(F.col("serial_no").alias("at"), F.lit(True).alias("open"))
    ways = (
        links.select("serial_no", "next_serial", F.col("next_serial").alias("at"), F.lit(1).cast("long").alias("steps"), F.col("link").alias("last"))
        .join(linked, "at", "left")
        .select("serial_no", "next_serial", "at", "steps", "last", F.coalesce("open", F.lit(False)).alias("open"), F.lit(True).alias("changed"))
        .checkpoint()
    )
    while ways.where("open and changed").limit(1).count():
        ahead = ways.select(F.col("serial_no").alias("at"), F.struct("at", "steps", "last", "open").alias("ahead"))
        moved = ways.where("open").join(ahead, "at")
        moved = moved.select(
            "serial_no",
            "next_serial",
            F.col("ahead.at").alias("at"),
            (F.col("steps") + F.col("ahead.steps")).alias("steps"),
            F.greatest("last", "ahead.last").alias("last"),
            F.col("ahead.open").alias("open"),
            (~F.col("ahead.open") | (F.col("ahead.last") > F.col("last"))).alias("changed"),
        )
        ways = ways.where("not open").union(moved).checkpoint()
    return ways


def replacement_chains(cards: DataFrame) -> DataFrame:
    """Every serial on a job card with the serial that replaced it, the latest one and the replacements between.

    Of several replacements of one serial the last counts, by ``sent_at`` (NULL
    first), then ``job_id``. Two old serials can share a new one. Where links form a
    circle, as on cards with old and new swapped, the last link in time leads to the
    latest serial, which itself has no next one.
    """
    shared_folder(cards.sparkSession)
    cards = clean_cards(cards)
    links = last_links(cards).checkpoint()
    ways = follow(links)
    circling = ways.where("open").select("serial_no", "last").checkpoint()
    if circling.limit(1).count():
        # Only the last link of a circle comes back as the last on the way from its own end.
        ends = links.join(circling.select(F.col("serial_no").alias("next_serial"), F.col("last").alias("link")), ["next_serial", "link"])
        kept = links.join(circling.select("serial_no"), "serial_no", "left_semi")
        kept = kept.join(ends.select(F.col("next_serial").alias("serial_no")), "serial_no", "left_anti").checkpoint()
        ways = ways.where("not open").union(follow(kept))
    serials = cards.select(F.explode(F.array("old_serial", "new_serial")).alias("serial_no")).dropna().distinct()
    return serials.join(ways, "serial_no", "left").select(
        "serial_no",
        "next_serial",
        F.coalesce("at", "serial_no").alias("latest_serial"),
        F.coalesce("steps", F.lit(0).cast("long")).alias("replacements"),
    )
