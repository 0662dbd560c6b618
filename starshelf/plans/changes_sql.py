"""DuckDB SQL equivalents of the upsert change reports."""

from starshelf.functions.shared_sql import (
    VALID_RATING_PREDICATE,
    valid_key_deliveries_sql,
)
from starshelf.schemas import BOOK_ATTRIBUTES

_LOAD_ORDER_WINDOW = "(PARTITION BY user_id, book_id ORDER BY load_no NULLS FIRST)"
_RATING_CHANGES = f"""(
SELECT *, lag(rating) OVER {_LOAD_ORDER_WINDOW} AS previous FROM (
    FROM fact_rating UNION ALL BY NAME
    SELECT user_id, book_id, load_no, max(rating)::SMALLINT AS rating
    FROM ratings_raw WHERE {VALID_RATING_PREDICATE} GROUP BY ALL
))"""

RATINGS_MERGE_SUMMARY_SQL = f"""
WITH steps AS {_RATING_CHANGES}, loads AS (SELECT DISTINCT load_no FROM ratings_raw)
SELECT load_no, count(rating) - count(previous) AS inserted,
       count(*) FILTER (rating > previous) AS raised,
       count(*) FILTER (rating < previous) AS lowered,
       count(*) FILTER (rating = previous) AS unchanged,
       (SELECT count(DISTINCT (user_id, book_id)) FROM steps AS s
        WHERE s.load_no IS NULL OR s.load_no <= loads.load_no) AS total_rows
FROM loads LEFT JOIN steps USING (load_no) GROUP BY load_no
"""

RATING_HISTORY_SQL = f"""
SELECT user_id, book_id, (row_number() OVER {_LOAD_ORDER_WINDOW})::INT AS version_no, rating,
       load_no AS from_load, lead(load_no) OVER {_LOAD_ORDER_WINDOW} AS to_load
FROM {_RATING_CHANGES} WHERE rating IS DISTINCT FROM previous
"""

_DIFFERENCES = " UNION ALL ".join(
    f"""
    SELECT book_id, '{name}' AS column_name, load_no,
           books.{name}::VARCHAR AS stored_value, latest.{name}::VARCHAR AS incoming_value
    FROM books JOIN latest USING (book_id) WHERE books.{name} IS DISTINCT FROM latest.{name}"""
    for name in BOOK_ATTRIBUTES
)

BOOKS_IGNORED_CHANGES_SQL = f"""
WITH latest AS (
    FROM {valid_key_deliveries_sql()} QUALIFY load_no = max(load_no) OVER (PARTITION BY book_id)
)
{_DIFFERENCES}
"""

FACTS_AS_OF_SQL = f"""
SELECT * EXCLUDE (version_no) FROM ({RATING_HISTORY_SQL})
WHERE coalesce(from_load <= 4, true) AND coalesce(to_load > 4, true)
"""
