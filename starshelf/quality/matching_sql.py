"""DuckDB reference queries for the referential integrity checks between ratings and the catalog."""

from starshelf.functions.shared_sql import mean, mean_in_hundredths


def _joined(key: str, how: str = "INNER") -> str:
    return f"books AS b {how} JOIN fact_rating AS f ON f.book_id = b.{key}"


def _build_most_rated_sql(key: str) -> str:
    return f"""(
    SELECT '{key}' AS join_key, b.book_id, title, count(*) AS ratings_count
    FROM {_joined(key)} GROUP BY ALL ORDER BY count(*) DESC, b.book_id LIMIT 10)"""


_ORPHANS = "fact_rating AS f ANTI JOIN books AS b ON f.book_id = b.source_book_id"

RATINGS_MATCH_COUNT_SQL = f"""
SELECT count(*) AS total_ratings,
       (SELECT count(*) FROM {_joined("book_id")}) AS matched_book_ids,
       (SELECT count(*) FROM {_joined("source_book_id")}) AS matched_source_ids,
       (SELECT count(*) FROM {_ORPHANS}) AS orphan_ratings
FROM fact_rating
"""

RATINGS_BUSIEST_BOOKS_SQL = f"{_build_most_rated_sql('book_id')} UNION ALL {_build_most_rated_sql('source_book_id')}"

SOURCE_ID_CONFLICTS_SQL = """
SELECT book_id, source_book_id, title,
       count(*) OVER (PARTITION BY source_book_id) AS books_sharing,
       (SELECT count(*) FROM fact_rating AS f WHERE f.book_id = source_book_id) AS ratings_affected
FROM books WHERE source_book_id IS NOT NULL QUALIFY books_sharing > 1
"""

ORPHAN_RATINGS_SQL = f"""
SELECT f.book_id, count(*) AS ratings_count,
       (SELECT min(load_no) FROM books_raw WHERE id = f.book_id) AS first_load_no
FROM {_ORPHANS} GROUP BY f.book_id
"""

CATALOG_FACT_RECONCILIATION_SQL = f"""
SELECT b.book_id, ratings_count AS catalog_count, average_rating::DOUBLE AS catalog_avg,
       count(rating) AS fact_count, {mean("rating")} AS fact_avg,
       ({mean_in_hundredths("rating")} - (100 * average_rating)::INT)::DOUBLE / 100 AS avg_gap,
       CASE WHEN source_book_id IS NULL THEN 'no_source_id'
            WHEN count(rating) = 0 THEN 'unrated' ELSE 'rated' END AS status
FROM {_joined("source_book_id", "LEFT")}
GROUP BY b.book_id, source_book_id, ratings_count, average_rating
"""
