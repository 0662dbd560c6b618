"""DuckDB reference SQL for the CSV file checks."""

from starshelf.sources.csv_records import BOOK_FEED, RATING_FEED, Feed
from starshelf.sources.csv_records_sql import headers, records, required_columns_sql


def _build_drift_sql(feed_name: str, feed: Feed) -> str:
    def build_difference_sql(left: str, right: str) -> str:
        difference = (
            f"list_filter({left}, lambda name: NOT list_contains({right}, name))"
        )
        return f"coalesce(array_to_string(list_sort(list_distinct({difference})), ','), '')"

    return f"""
    SELECT '{feed_name}' AS feed, file_id,
           {build_difference_sql(required_columns_sql(feed), "header")} AS missing_columns,
           {build_difference_sql("header", str(feed.schema.names))} AS extra_columns
    FROM {headers(f"{feed_name}_csv")}"""


CSV_HEADER_DRIFT_SQL = f"{_build_drift_sql('books', BOOK_FEED)} UNION ALL {_build_drift_sql('ratings', RATING_FEED)}"

READ_BOOKS_CSV_SQL = f"""
SELECT file_id, record_no, book_id, id AS source_book_id,
       * EXCLUDE (file_id, record_no, book_id, id)
         REPLACE (average_rating::DOUBLE AS average_rating)
FROM {records("books_csv", BOOK_FEED)}
"""

READ_RATINGS_CSV_SQL = f"FROM {records('ratings_csv', RATING_FEED)}"
