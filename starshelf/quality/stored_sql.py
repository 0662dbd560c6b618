"""DuckDB reference queries for the data quality checks on stored tables."""

BOOKS_QUALITY_REPORT_SQL = """
SELECT count(*) - count(nullif(title, '')) AS missing_titles,
       count(DISTINCT book_id) FILTER (copies > 1) AS duplicate_ids,
       min(average_rating)::DOUBLE AS min_rating, max(average_rating)::DOUBLE AS max_rating,
       count(*) - count(nullif(authors, '')) AS missing_authors
FROM (SELECT *, count(*) OVER (PARTITION BY book_id) AS copies FROM books)
"""

RATINGS_QUALITY_REPORT_SQL = """
WITH matched AS (FROM fact_rating SEMI JOIN books USING (book_id)),
figures AS (
    SELECT count(*) AS fact_rows, count(*) - count(user_id) AS null_user_id,
           count(*) - count(book_id) AS null_book_id, count(*) - count(rating) AS null_rating,
           min(rating)::BIGINT AS min_rating, max(rating)::BIGINT AS max_rating,
           count(DISTINCT (user_id, book_id)) FILTER (copies > 1) AS duplicate_pairs,
           count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS out_of_range,
           (SELECT count(*) FROM matched) AS matched_book_ids
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, book_id) AS copies FROM fact_rating)
)
SELECT check_name, 0::BIGINT AS item, figure
FROM figures UNPIVOT INCLUDE NULLS (figure FOR check_name IN (COLUMNS(*)))
UNION ALL (SELECT 'rating_count', rating, count(*) FROM fact_rating GROUP BY 2)
UNION ALL (
    SELECT 'busiest_user', user_id, count(*) FROM fact_rating GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10
)
UNION ALL (
    SELECT 'busiest_book', book_id, count(*) FROM matched GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10
)
"""
