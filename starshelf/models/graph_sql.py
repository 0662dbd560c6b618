"""DuckDB SQL for PageRank, updating both user and book scores in every iteration."""

BOOK_GRAPH_RANK_SQL = """
WITH RECURSIVE likes AS (FROM fact_rating WHERE rating >= 4),
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY is_book, id) AS degree FROM (
        SELECT true AS is_book, book_id AS id, user_id AS neighbour FROM likes
        UNION ALL SELECT false, user_id, book_id FROM likes
    )
),
scores AS (
    SELECT DISTINCT 0 AS iteration, is_book, id, degree AS links, 1::DOUBLE AS score FROM edges
    UNION ALL
    SELECT iteration + 1, NOT is_book, neighbour, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN edges USING (is_book, id) WHERE iteration < 10 GROUP BY ALL
)
SELECT id AS book_id, links AS fans, score FROM scores WHERE iteration = 10 AND is_book
"""
