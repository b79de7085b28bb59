"""Named jobs: each reads the ledger tables from one folder and returns its result.

Every job takes ``(spark, folder)`` where ``folder`` holds ``movements``,
``masters``, ``aliases`` and ``ignore_list`` as Parquet. Report parameters
default to the close of the financial year the ledger covers (as of
2024-04-01); pass other values as keyword arguments.

Jobs that must produce files (snapshots, side tables, exports) write them to
a new folder under the session's ``spark.checkpoint.dir`` and return the
written table read back, which also cuts the lineage of what follows.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitledger.operators import dimensions, grid, hierarchy, history, quality
from unitledger.operators.replacements import replacement_chains
from unitledger.plans import census, changes, reports, serials, service, statements, summaries
from unitledger.session import new_output_path, shared_folder
from unitledger.sources import snapshots
from unitledger.sources.tables import LedgerTables, listed_serials, read_ignore_lines, read_service_jobs

LOG = logging.getLogger(__name__)

REPORT_DATE = "2024-04-01"
YEAR_END_CUTOFF = "2022-03-31 23:59:59"
PERIOD = ("2023-04-01", "2024-04-01")
STATEMENT_MONTHS = ("2023-04", "2024-03")
#: Days after a month's end until its books close.
CLOSE_DAYS = 5
LAST_REPORT = "2024-03-01T00:00:00Z"
SALE_HORIZONS = (30, 90, 180, 365)
AGE_BANDS = (0, 90, 180, 365, 730)
DROPDOWN_FILTERS = {"current_stock": ["in stock"], "suspected": ["No"]}
FILTER_BOX = [("stock", ["in stock"]), ("item", ["zentro"])]
SEARCH_TERMS = ["zentro", "stock"]
SORT_KEYS = [("days_since_start", False), ("item_name", True)]
PAGE_KEYS = [("days_since_start", False)]
TOTAL_FILTERS = {"current_stock": ["in stock"]}
TOTAL_COLUMNS = ["phase_count", "days_since_start", "qty"]
FACET_COLUMNS = [
    "serial_no",
    "item_name",
    "location",
    "item_group",
    "parent_group",
    "alt_group",
    "start_date",
    "phase_count",
    "story_short",
    "story_full",
    "current_stock",
    "suspected",
]


def _tables(spark: SparkSession, folder: str) -> LedgerTables:
    return LedgerTables.load(spark, folder)


# Reports ---------------------------------------------------------------------


def _served(report: DataFrame, output: str | None) -> DataFrame:
    """Write a stored report as gzipped JSON Lines, NULL fields kept, and return the same records in order."""
    path = output or new_output_path(report.sparkSession, "report-json")
    snapshots.write_json_lines(report, path, compression="gzip")
    return report


def ageing_report(spark: SparkSession, folder: str, as_of: str = REPORT_DATE, output: str | None = None) -> DataFrame:
    """The served ageing report, one row per serial, ordered by serial.

    It is written as gzipped JSON Lines with NULL fields kept, the form downstream
    consumers read: to ``output``, or to a new folder under spark.checkpoint.dir.
    """
    shared_folder(spark)
    return _served(reports.ageing_report(_tables(spark, folder), as_of, stored=True), output)


def sales_report(spark: SparkSession, folder: str, as_of: str = REPORT_DATE, output: str | None = None) -> DataFrame:
    """The ageing report with signed stories, real-sale verdict and purchase-to-sale days.

    It is written like the ageing report.
    """
    shared_folder(spark)
    return _served(reports.sales_report(_tables(spark, folder), as_of, stored=True), output)


def lifecycle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered lifecycle per serial with status from the last voucher."""
    return reports.lifecycle_report(_tables(spark, folder))


def defect_aware_ageing_report(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Ageing report with status from the defective location and the ignore tag."""
    shared_folder(spark)
    return reports.defect_aware_ageing_report(_tables(spark, folder), as_of, stored=True)


def ageing_report_excluding_listed(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Ageing report without the serials on the ignore list."""
    shared_folder(spark)
    return reports.ageing_report_excluding_listed(_tables(spark, folder), as_of, stored=True)


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and net quantity per voucher category."""
    return census.category_counts(_tables(spark, folder).movements)


def current_location_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Serials in stock or ignored per location where each unit came in last."""
    return summaries.current_location_stock(_tables(spark, folder))


# Ledger maintenance ------------------------------------------------------------


def load_ledger_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the schema, drop re-sent copies and write a clean Parquet snapshot."""
    path = new_output_path(spark, "ledger-snapshot")
    snapshot, dropped = snapshots.load_snapshot(_tables(spark, folder).movements, path)
    LOG.info("ledger snapshot written to %s; %d re-sent copies dropped", path, dropped)
    return snapshot


def tag_ignored_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every movement of a listed serial ``ignore``, written as a new snapshot."""
    t = _tables(spark, folder)
    tagged = snapshots.tag_listed(t.movements, t.listed)
    return snapshots.write_snapshot(tagged, new_output_path(spark, "ledger-tagged"))


def unify_serial_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with one spelling per serial, written as a new snapshot; the source stays as it is."""
    t = _tables(spark, folder)
    unified = snapshots.unify_serials(t.movements, t.ignore_lines)
    return snapshots.write_snapshot(unified, new_output_path(spark, "ledger-unified"))


def inspect_listed_serials(spark: SparkSession, folder: str) -> DataFrame:
    """All raw ledger rows of the listed serials."""
    t = _tables(spark, folder)
    return snapshots.select_serials(t.movements, t.listed)


def read_ignore_list(spark: SparkSession, folder: str) -> DataFrame:
    """The clean, distinct set of listed serials."""
    return listed_serials(read_ignore_lines(spark, f"{folder.rstrip('/')}/ignore_list.parquet"))


def export_report_json(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """Write the ageing report as JSON Lines to a new folder; return the records read back."""
    return ageing_report(spark, folder, as_of)


def validate_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule each movement breaks, written as a side table."""
    t = _tables(spark, folder)
    flagged = quality.validate_movements(t.movements, t.masters)
    return snapshots.write_snapshot(flagged, new_output_path(spark, "ledger-rule-breaks"))


# Data quality -------------------------------------------------------------------


def master_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.master_code_conflicts(_tables(spark, folder).masters)


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.orphan_references(t.movements, t.masters)


def repeated_movements(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_movements(_tables(spark, folder).movements)


def negative_balance_serials(spark: SparkSession, folder: str) -> DataFrame:
    return serials.negative_balance_serials(_tables(spark, folder).movements)


def impossible_stock_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a serial was sold before it was there, or in stock twice."""
    return serials.impossible_stock_periods(_tables(spark, folder).movements)


def ignore_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.ignore_list_audit(_tables(spark, folder))


def multi_item_serials(spark: SparkSession, folder: str) -> DataFrame:
    return quality.multi_item_serials(_tables(spark, folder).movements)


def serial_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.serial_case_variants(_tables(spark, folder).movements)


# The report grid ----------------------------------------------------------------


def _numbered_histories(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    """The numbered rows of the ageing report with their history in place of its stories."""
    t = _tables(spark, folder)
    serial_order = history.serial_rows(t.movements).select("serial_no").distinct()
    rows = reports.ageing_histories(t, as_of)
    return rows.join(grid.with_row_index(serial_order, ["serial_no"]), "serial_no").select("row_index", *rows.columns)


def report_row_index(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    """The ageing report with a 1-based row index assigned before any filter.

    Only the serials are sorted and stored to number them. The report's rows take their
    number by serial, so filters and searches on this result run without storing it.
    """
    return reports.with_stories(_numbered_histories(spark, folder, as_of))


def report_select_columns(spark: SparkSession, folder: str, visible: list | None = None, titles: bool = False) -> DataFrame:
    return grid.select_columns(report_row_index(spark, folder), visible, titles)


def report_exact_filter(spark: SparkSession, folder: str, filters: dict | None = None) -> DataFrame:
    return grid.filter_exact_any(report_row_index(spark, folder), DROPDOWN_FILTERS if filters is None else filters)


def report_contains_filter(spark: SparkSession, folder: str, clauses: list | None = None) -> DataFrame:
    return grid.filter_contains_any(report_row_index(spark, folder), FILTER_BOX if clauses is None else clauses)


def report_search(spark: SparkSession, folder: str, terms: list | None = None) -> DataFrame:
    return grid.search_rows(report_row_index(spark, folder), SEARCH_TERMS if terms is None else terms)


def report_sort(spark: SparkSession, folder: str, keys: list | None = None) -> DataFrame:
    """The numbered report in the order of ``keys``.

    Stories are written out after the sort, unless it is by one of them. Rows are stored
    before they are sorted, since a sort reads its input twice.
    """
    keys = SORT_KEYS if keys is None else keys
    if any(name in history.STORY_KINDS for name, _ in keys):
        return grid.sort_rows(report_row_index(spark, folder), keys)
    return reports.with_stories(grid.sort_rows(_numbered_histories(spark, folder, REPORT_DATE).checkpoint(), keys))


def report_page(spark: SparkSession, folder: str, keys: list | None = None, page: int = 2, size: int = 100) -> DataFrame:
    """One page of the sorted report.

    Only serials and sort keys are numbered; the report is then built for the page's serials.
    """
    keys = PAGE_KEYS if keys is None else keys
    t = _tables(spark, folder)
    narrow = {"serial_no", *(name for name, _ in keys if name != "row_index")}
    names = dimensions.NameCodec(t.masters, t.aliases)
    indexed = grid.with_row_index(reports.ageing_rows(t, REPORT_DATE, names).select(*sorted(narrow)), ["serial_no"])
    places = grid.paginate(grid.sort_rows(indexed, keys), page, size).select("sort_position", "row_index", "serial_no")
    if size != -1:
        places = F.broadcast(places)  # one page, at most the largest of grid.PAGE_SIZES
    rows = reports.ageing_rows(replace(t, movements=snapshots.select_serials(t.movements, places)), REPORT_DATE, names)
    return rows.join(places, "serial_no").select("sort_position", "row_index", *rows.columns).orderBy("sort_position")


def report_facets(spark: SparkSession, folder: str, columns: list | None = None) -> DataFrame:
    return grid.facet_values(reports.ageing_rows(_tables(spark, folder), REPORT_DATE), columns or FACET_COLUMNS)


def report_filtered_totals(
    spark: SparkSession, folder: str, filters: dict | None = None, columns: list | None = None
) -> DataFrame:
    rows = reports.ageing_rows(_tables(spark, folder), REPORT_DATE)
    kept = grid.filter_exact_any(rows, TOTAL_FILTERS if filters is None else filters)
    return grid.filtered_totals(kept, columns or TOTAL_COLUMNS)


# Roll-ups -------------------------------------------------------------------------


def stock_by_location(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return census.stock_by_location(t.movements, t.masters)


def stock_by_item(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    return summaries.stock_by_item(reports.ageing_rows(_tables(spark, folder), as_of))


def stock_by_group(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    return summaries.stock_by_group(reports.ageing_rows(_tables(spark, folder), as_of))


def ageing_buckets(spark: SparkSession, folder: str, as_of: str = REPORT_DATE, edges=AGE_BANDS) -> DataFrame:
    return summaries.ageing_buckets(reports.ageing_rows(_tables(spark, folder), as_of), edges)


def unserialised_stock_ageing(spark: SparkSession, folder: str, as_of: str = REPORT_DATE, edges=AGE_BANDS) -> DataFrame:
    """What is left of each item's stock without serials per age band, first in, first out."""
    t = _tables(spark, folder)
    return summaries.unserialised_stock_ageing(t.movements, t.masters, as_of, edges)


def monthly_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return census.monthly_category_counts(_tables(spark, folder).movements)


def monthly_actual_sales(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    return summaries.monthly_actual_sales(reports.sales_rows(_tables(spark, folder), as_of))


def purchase_to_sale_summary(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    return summaries.purchase_to_sale_summary(reports.sales_rows(_tables(spark, folder), as_of))


def purchase_cohort_sell_through(
    spark: SparkSession, folder: str, horizons: tuple[int, ...] = SALE_HORIZONS, as_of: str = REPORT_DATE
) -> DataFrame:
    """The share of each month's purchases that was really sold within so many days, per item group."""
    return summaries.purchase_cohort_sell_through(reports.sales_rows(_tables(spark, folder), as_of), horizons)


def stock_as_of(spark: SparkSession, folder: str, cutoff: str = YEAR_END_CUTOFF) -> DataFrame:
    return census.stock_as_of(_tables(spark, folder).movements, cutoff)


def period_reconciliation(spark: SparkSession, folder: str, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    return census.period_reconciliation(_tables(spark, folder).movements, start, end)


def category_counts_by_item(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return census.category_counts_by_item(t.movements, t.masters)


def monthly_stock_statement(spark: SparkSession, folder: str, first: str = STATEMENT_MONTHS[0], last: str = STATEMENT_MONTHS[1]) -> DataFrame:
    """Opening, inward, outward and closing quantity per month, item and location."""
    t = _tables(spark, folder)
    return statements.monthly_stock_statement(t.movements, t.masters, first, last)


def restated_month_closings(
    spark: SparkSession, folder: str, first: str = STATEMENT_MONTHS[0], last: str = STATEMENT_MONTHS[1], close_days: int = CLOSE_DAYS
) -> DataFrame:
    """Closed months whose stock was changed afterwards by back-dated entries, per item."""
    t = _tables(spark, folder)
    return statements.restated_month_closings(t.movements, t.masters, first, last, close_days)


def stock_status_changes(spark: SparkSession, folder: str, cutoff: str = LAST_REPORT) -> DataFrame:
    """Serials whose line in the ageing report changed through movements posted since ``cutoff``."""
    return changes.stock_status_changes(_tables(spark, folder), cutoff)


def stock_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return census.stock_reconciliation(_tables(spark, folder).movements)


def ledger_profile(spark: SparkSession, folder: str) -> DataFrame:
    return census.ledger_profile(_tables(spark, folder).movements)


def approx_ledger_profile(spark: SparkSession, folder: str) -> DataFrame:
    return census.approx_ledger_profile(_tables(spark, folder).movements)


def approx_age_quantiles(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    return summaries.approx_age_quantiles(reports.ageing_rows(_tables(spark, folder), as_of))


def approx_purchase_to_sale_quantiles(spark: SparkSession, folder: str, as_of: str = REPORT_DATE) -> DataFrame:
    return summaries.approx_purchase_to_sale_quantiles(reports.sales_rows(_tables(spark, folder), as_of))


def oldest_in_stock_serials(spark: SparkSession, folder: str, as_of: str = REPORT_DATE, k: int = 100) -> DataFrame:
    return summaries.oldest_in_stock_serials(reports.ageing_rows(_tables(spark, folder), as_of), k)


# Dimension and per-serial building blocks ----------------------------------------------


def primary_names(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.primary_names(_tables(spark, folder).aliases)


def group_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dimensions.group_hierarchy(t.masters, t.aliases)


def item_dimension(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dimensions.item_dimension(t.masters, t.aliases)


def enriched_movements(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dimensions.enrich_movements(t.movements, t.masters, t.aliases)


def movement_labels(spark: SparkSession, folder: str) -> DataFrame:
    return serials.movement_labels(_tables(spark, folder).movements)


def phase_numbered_movements(spark: SparkSession, folder: str) -> DataFrame:
    return serials.phase_numbered_movements(_tables(spark, folder).movements)


def serial_stories(spark: SparkSession, folder: str) -> DataFrame:
    return serials.serial_story_texts(_tables(spark, folder).movements)


def serial_story_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each serial's history as one row per movement, for histories of any length."""
    return history.serial_story_lines(history.serial_rows(_tables(spark, folder).movements))


def godown_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's transfers between godowns, those with only one side recorded included."""
    tables = _tables(spark, folder)
    return serials.godown_transfers(tables.movements, tables.masters)


def serial_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return serials.serial_attributes(_tables(spark, folder))


def serial_net_stock(spark: SparkSession, folder: str) -> DataFrame:
    return serials.serial_net_stock(_tables(spark, folder).movements)


def first_last_movement(spark: SparkSession, folder: str) -> DataFrame:
    return serials.first_last_movement(_tables(spark, folder).movements)


def same_day_purchase_sale(spark: SparkSession, folder: str) -> DataFrame:
    return serials.same_day_purchase_sale(_tables(spark, folder).movements)


def sale_after_journal(spark: SparkSession, folder: str) -> DataFrame:
    return serials.sale_after_journal(_tables(spark, folder).movements)


def actual_sale_verdict(spark: SparkSession, folder: str) -> DataFrame:
    return serials.actual_sale_verdict(_tables(spark, folder).movements)


def purchase_to_sale_days(spark: SparkSession, folder: str) -> DataFrame:
    return serials.purchase_to_sale_days(_tables(spark, folder).movements)


def stock_status_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return serials.stock_status_comparison(_tables(spark, folder))


def suspected_serials(spark: SparkSession, folder: str) -> DataFrame:
    return serials.suspected_serials(_tables(spark, folder).movements)


def units_at_service(spark: SparkSession, folder: str) -> DataFrame:
    return serials.units_at_service(_tables(spark, folder))


def serial_replacement_chains(spark: SparkSession, folder: str) -> DataFrame:
    """The latest serial of every unit on a job card of the service centre."""
    return replacement_chains(read_service_jobs(spark, f"{folder.rstrip('/')}/service_jobs.parquet"))


def physical_unit_histories(spark: SparkSession, folder: str) -> DataFrame:
    """One history per physical unit across all serials it has carried."""
    cards = read_service_jobs(spark, f"{folder.rstrip('/')}/service_jobs.parquet")
    return service.physical_unit_histories(_tables(spark, folder).movements, cards)


def service_journal_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Units sent to or returned from service that only the ledger or only the job cards record."""
    cards = read_service_jobs(spark, f"{folder.rstrip('/')}/service_jobs.parquet")
    return service.service_journal_reconciliation(_tables(spark, folder).movements, cards)


def group_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.group_ancestry(_tables(spark, folder).masters)


def stock_by_ancestor_group(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return hierarchy.stock_by_ancestor_group(t.movements, t.masters)

