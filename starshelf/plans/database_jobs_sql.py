"""DuckDB SQL equivalents of the database jobs."""

from starshelf.reports.leaderboards_sql import USER_ACTIVITY

DATABASE_APPEND_SQL = """
SELECT * REPLACE (NULL::BIGINT AS source_book_id, average_rating::DOUBLE AS average_rating)
FROM books
"""

DATABASE_REPORT_SQL = f"FROM {USER_ACTIVITY}"
