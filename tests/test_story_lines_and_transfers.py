"""Story lines against whole stories, and transfers against a history worked out by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from scenarios import scenario_tables
from unitledger.operators.history import STRETCH, serial_rows, serial_stories, serial_story_lines
from unitledger.plans.serials import godown_transfers

KINDS = {
    "line_short": ("story_short", "\r\n"),
    "line_full": ("story_full", "\r\n"),
    "signed_line_short": ("signed_story_short", "\r\n"),
    "signed_line_full": ("signed_story_full", "\r\n"),
    "lifecycle_line": ("story", "\n"),
}


def test_lines_join_to_the_stories(spark):
    rows = serial_rows(scenario_tables(spark).movements)
    lines = {}
    for row in serial_story_lines(rows).orderBy("serial_no", "phase_no").collect():
        lines.setdefault(row.serial_no, []).append(row)
    stories = serial_stories(rows, [kind for kind, _ in KINDS.values()]).collect()
    assert sum(map(len, lines.values())) == rows.count() and len(stories) == len(lines)
    for story in stories:
        for column, (kind, separator) in KINDS.items():
            kept = [line[column] for line in lines[story.serial_no] if line[column] is not None]
            assert story[kind] == (separator.join(kept) if kept else None)


def test_long_history_keeps_every_line_and_number(spark):
    """A history of several stretches, with movements that no story or only some stories show."""
    rows = spark.range(1, 2 * STRETCH + 4).select(
        F.lit("").alias("serial_no"),
        F.when(F.col("id") > 3, F.expr("timestamp_ntz '2020-01-01 00:00:00' + make_interval(0, 0, 0, int(id div 4))")).alias("moved_at"),
        F.col("id").alias("movement_id"),
        F.element_at(F.array(*map(F.lit, [9, 2, 77, 8, 10])), (F.col("id") % 5 + 1).cast("int")).alias("voucher_type"),
        F.element_at(F.array(*map(F.lit, [-1, 1, 5])), (F.col("id") % 3 + 1).cast("int")).alias("qty"),
    )
    lines = serial_story_lines(rows).orderBy("phase_no").collect()
    (story,) = serial_stories(rows, [kind for kind, _ in KINDS.values()]).collect()
    for column, (kind, separator) in KINDS.items():
        assert story[kind] == separator.join(line[column] for line in lines if line[column] is not None)


def test_dated_stories_are_written_without_taking_histories_apart(spark):
    """An array of millions of lines would not fit beside the text of the blank serial."""
    rows = serial_rows(scenario_tables(spark).movements)
    plan = serial_stories(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "listagg" in plan and "transform(" not in plan and "split(" not in plan


def test_transfers_pair_departures_with_arrivals(spark):
    first, second = datetime(2023, 1, 1), datetime(2023, 2, 1)
    moves = [
        (1, " A ", 10, first, 5, -1),
        (2, "A", 11, first, 5, 1),
        (2, "A", 11, first, 5, 1),
        (3, "A", 11, second, 5, -1),
        (4, "B", 99, None, 5, 1),
        (5, "B", 10, first, 9, -1),
        (6, " ", 10, first, 5, -1),
        (7, None, 10, first, 5, -1),
        (8, "C", 10, first, 5, None),
    ]
    schema = "movement_id long, serial_no string, location_code long, moved_at timestamp_ntz, voucher_type int, qty int"
    masters = spark.createDataFrame([(10, "Main", 12), (11, "Shop", 12)], "code long, name string, master_type int")
    found = godown_transfers(spark.createDataFrame(moves, schema), masters)
    assert {tuple(r) for r in found.collect()} == {
        ("A", 1, 1, first, "Main", 2, first, "Shop", True),
        ("A", 2, 3, second, "Shop", None, None, None, False),
        ("B", 1, None, None, None, 4, None, None, False),
    }
    assert found.where(F.col("complete").isNull()).count() == 0
