from unitledger import jobs


def test_page_equals_the_same_rows_of_the_sorted_report(spark, small_folder):
    keys = [("current_stock", True), ("days_since_start", False)]
    whole = jobs.report_sort(spark, small_folder, keys).where("sort_position between 51 and 100")
    page = jobs.report_page(spark, small_folder, keys, page=1, size=50)
    assert page.columns == whole.columns
    assert page.collect() == whole.orderBy("sort_position").collect()
