"""DuckDB SQL for debiased book scores, with the iterations unrolled into CTEs."""

_ITERATION_CTES = "".join(f""",
    books_{step} AS MATERIALIZED (
        SELECT book_id, count(*) AS n, sum(centred - shift) / (count(*) + 25) AS shift
        FROM ratings JOIN users_{step - 1} USING (user_id) GROUP BY book_id
    ),
    users_{step} AS MATERIALIZED (
        SELECT user_id, sum(centred - shift) / (count(*) + 10) AS shift
        FROM ratings JOIN books_{step} USING (book_id) GROUP BY user_id
    )""" for step in range(1, 11))

DEBIASED_BOOK_SCORES_SQL = f"""
WITH ratings AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS centred FROM fact_rating),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM ratings){_ITERATION_CTES}
SELECT book_id, n AS ratings_count, (SELECT avg(rating) FROM fact_rating) + shift AS debiased_score
FROM books_10
"""
