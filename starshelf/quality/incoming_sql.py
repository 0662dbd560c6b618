"""DuckDB reference queries for the data quality checks on typed incoming batches."""

BOOKS_DUPLICATE_IDS_SQL = """
SELECT load_no, book_id, count(*) AS dup_cnt FROM books_raw GROUP BY ALL HAVING dup_cnt > 1
"""

RATINGS_DUPLICATE_KEYS_SQL = """
SELECT user_id, book_id, count(*) AS dup_cnt FROM ratings_raw GROUP BY ALL HAVING dup_cnt > 1
"""

RATINGS_OUT_OF_RANGE_SQL = """
SELECT user_id, book_id, rating FROM ratings_raw WHERE rating NOT BETWEEN 1 AND 5
"""

_MEASURES = """
count(*) AS row_count, count(*) - count(user_id) AS null_user_id,
count(*) - count(book_id) AS null_book_id, count(*) - count(rating) AS null_rating,
min(rating)::INT AS min_rating, max(rating)::INT AS max_rating,
count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS out_of_range,
count(DISTINCT (user_id, book_id)) FILTER (copies > 1 AND user_id NOT NULL AND book_id NOT NULL)
    AS duplicate_pairs,
null_user_id + null_book_id + null_rating + out_of_range + duplicate_pairs = 0 AS accepted
"""

RATINGS_CONSTRAINT_GATE_SQL = f"""
SELECT 'fact_rating' AS candidate, {_MEASURES}
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, book_id) AS copies FROM fact_rating)
UNION ALL
SELECT 'load_' || load_no, {_MEASURES}
FROM (SELECT *, count(*) OVER (PARTITION BY load_no, user_id, book_id) AS copies FROM ratings_raw)
GROUP BY load_no
"""
