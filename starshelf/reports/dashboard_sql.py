"""DuckDB reference queries for the dashboard tables."""

from starshelf.reports.leaderboards_sql import (
    MOST_ACTIVE_USERS_SQL,
    RATED_BOOKS,
    RATING_DISTRIBUTION_SQL,
)

_BAR_ORDER = "ORDER BY ratings_count DESC, avg_rating DESC, title NULLS LAST, book_id"

DASHBOARD_TABLE_COUNTS_SQL = """
SELECT unnest(['books', 'fact_rating']) AS table_name,
       unnest([(SELECT count(*) FROM books), (SELECT count(*) FROM fact_rating)]) AS table_rows
"""

DASHBOARD_TOP_BOOKS_SQL = f"""
SELECT * EXCLUDE (language_code),
       title || ' — ' || string_split(authors, ',')[1] AS label,
       printf('%d • %.2f', ratings_count, avg_rating) AS value_label
FROM {RATED_BOOKS} {_BAR_ORDER} LIMIT 10
"""

DASHBOARD_DISTRIBUTION_SQL = (
    f"SELECT *, rating::VARCHAR AS label FROM ({RATING_DISTRIBUTION_SQL})"
)

DASHBOARD_ACTIVE_USERS_SQL = (
    f"SELECT *, user_id::VARCHAR AS label FROM ({MOST_ACTIVE_USERS_SQL})"
)

DASHBOARD_EXPORT_SQL = f"""
SELECT 'table_counts' AS panel, row_number() OVER (ORDER BY table_name)::INT AS place,
       table_name AS label, table_rows AS amount, NULL::DOUBLE AS avg_rating
FROM ({DASHBOARD_TABLE_COUNTS_SQL})
UNION ALL
SELECT 'distribution', row_number() OVER (ORDER BY rating)::INT, label, ratings_count, NULL
FROM ({DASHBOARD_DISTRIBUTION_SQL})
UNION ALL
SELECT 'active_users', row_number() OVER (ORDER BY ratings_given DESC, user_id)::INT,
       label, ratings_given, avg_rating_given
FROM ({DASHBOARD_ACTIVE_USERS_SQL})
UNION ALL
SELECT 'top_books', row_number() OVER ({_BAR_ORDER})::INT, label, ratings_count, avg_rating
FROM ({DASHBOARD_TOP_BOOKS_SQL})
"""
