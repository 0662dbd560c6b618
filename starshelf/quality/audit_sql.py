"""DuckDB reference SQL for the stored table audits."""

from starshelf.schemas import BOOKS, FACT_RATING


def build_violations_sql(books: str = "books", facts: str = "fact_rating") -> str:
    """Build a query that counts failing rows in ``books`` and ``facts`` by check and key."""
    return f"""
    SELECT 'null_value' AS check_name, user_id, book_id, rating::INT AS rating,
           count(*) AS row_count
    FROM {facts} WHERE user_id IS NULL OR book_id IS NULL OR rating IS NULL GROUP BY 2, 3, 4
    UNION ALL SELECT 'out_of_range', user_id, book_id, rating, count(*)
    FROM {facts} WHERE rating < 1 OR rating > 5 GROUP BY 2, 3, 4
    UNION ALL SELECT 'duplicate_pair', user_id, book_id, NULL, count(*)
    FROM {facts} GROUP BY 2, 3 HAVING count(*) > 1
    UNION ALL SELECT 'duplicate_book', NULL, book_id, NULL, count(*)
    FROM {books} GROUP BY 3 HAVING count(*) > 1
    UNION ALL SELECT 'missing_title', NULL, book_id, NULL, count(*)
    FROM {books} WHERE coalesce(title, '') = '' GROUP BY 3
    UNION ALL SELECT 'missing_authors', NULL, book_id, NULL, count(*)
    FROM {books} WHERE coalesce(authors, '') = '' GROUP BY 3"""


STORED_OFFENDERS_SQL = build_violations_sql()

WAREHOUSE_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           min(v)::VARCHAR AS min_value, max(v)::VARCHAR AS max_value,
           first(v ORDER BY n DESC, v)::VARCHAR AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS n FROM {table})"""
    for table, schema in [("books", BOOKS), ("fact_rating", FACT_RATING)]
    for name in schema.names
)
