"""Brute-force cosine similarity between books, in DuckDB SQL."""

SIMILAR_BOOKS_SQL = """
WITH ratings AS (
    SELECT *, sum(rating * rating) OVER (PARTITION BY book_id) AS squares FROM fact_rating
), pairs AS (
    SELECT a.book_id, b.book_id AS other_book_id, count(*) AS common_readers,
           round(sum(a.rating * b.rating) / sqrt(max(a.squares) * max(b.squares)), 6) AS similarity
    FROM ratings AS a JOIN ratings AS b ON a.user_id = b.user_id AND a.book_id <> b.book_id
    GROUP BY ALL HAVING common_readers >= 5
)
SELECT book_id, other_book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY similarity DESC, other_book_id)::INT
           AS place,
       common_readers, similarity
FROM pairs QUALIFY place <= 10
"""
