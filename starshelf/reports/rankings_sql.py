"""DuckDB reference queries for the Bayesian ranking reports."""

from starshelf.functions.shared_sql import (
    top_books_sql,
    upserted_facts_sql,
    score,
    scored_books_sql,
)

_ORDER = "ORDER BY bayesian_score DESC NULLS FIRST, ratings_count DESC, book_id"
_SCORE_UNDER_PRIOR = score(
    "ratings_count",
    "round(100 * fact_avg_rating)::INT",
    "(100 * prior_mean)::INT",
    "prior_weight",
)

FACT_BAYESIAN_TOP_SQL = top_books_sql()

BAYESIAN_PRIOR_SWEEP_SQL = f"""
SELECT prior_id, row_number() OVER (PARTITION BY prior_id {_ORDER})::INT AS place,
       book_id, ratings_count, bayesian_score
FROM (
    SELECT prior_id, book_id, ratings_count, {_SCORE_UNDER_PRIOR} AS bayesian_score
    FROM ({scored_books_sql()}), score_priors
)
QUALIFY place <= 100
"""

LEADERBOARD_MOVEMENT_SQL = f"""
WITH earlier AS (SELECT *, row_number() OVER ({_ORDER}) AS place FROM ({scored_books_sql()})),
later AS (SELECT *, row_number() OVER ({_ORDER}) AS place FROM ({scored_books_sql(upserted_facts_sql())}))
SELECT book_id, earlier.place AS rank_before, later.place AS rank_after,
       earlier.bayesian_score AS score_before, later.bayesian_score AS score_after
FROM later LEFT JOIN earlier USING (book_id)
WHERE rank_before <= 100 OR rank_after <= 100
"""
