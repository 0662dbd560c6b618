"""DuckDB reference queries for the catalog reports."""

from starshelf.functions.shared_sql import mean, mean_in_hundredths, score

_HUNDREDTHS = "(100 * average_rating)::INT"

CATALOG_BAYESIAN_TOP_SQL = f"""
SELECT book_id, title, authors, average_rating::DOUBLE AS average_rating, ratings_count,
       {score("ratings_count", _HUNDREDTHS)} AS bayesian_score
FROM books WHERE ratings_count IS NOT NULL
ORDER BY bayesian_score DESC NULLS FIRST, ratings_count DESC, book_id LIMIT 100
"""

BAYESIAN_FULL_RANKING_SQL = f"""
WITH voted AS (FROM books WHERE average_rating IS NOT NULL AND ratings_count > 0),
with_prior AS (SELECT *, (SELECT {mean_in_hundredths("average_rating")} FROM voted) AS m FROM voted)
SELECT book_id, m::DOUBLE / 100 AS prior_mean,
       {score("ratings_count", _HUNDREDTHS, "m")} AS bayesian_score,
       row_number() OVER (ORDER BY bayesian_score DESC, ratings_count DESC, book_id) AS place
FROM with_prior
"""

TOP_AUTHORS_SQL = f"""
SELECT string_split(authors, ',')[1] AS main_author, sum(ratings_count)::BIGINT AS total_ratings,
       {mean("average_rating")} AS avg_rating, count(*) AS books_count
FROM books WHERE authors IS NOT NULL GROUP BY ALL
ORDER BY total_ratings DESC NULLS FIRST, main_author LIMIT 20
"""

CATALOG_HISTOGRAM_SQL = f"""
SELECT {_HUNDREDTHS} // 100 AS rating_bucket, count(*) AS books_count
FROM books WHERE average_rating IS NOT NULL GROUP BY ALL
"""

_YEARLY_STATS = f"""
SELECT original_publication_year, {mean("average_rating")} AS avg_rating,
       count(*) AS books_published
FROM books WHERE original_publication_year IS NOT NULL GROUP BY ALL
"""

YEARLY_TREND_SQL = f"{_YEARLY_STATS} HAVING books_published >= 5"

EARLIEST_YEARS_SQL = f"{_YEARLY_STATS} ORDER BY 1 LIMIT 20"

TOP_RATED_SQL = """
SELECT title, authors, average_rating::DOUBLE AS average_rating, ratings_count
FROM books WHERE ratings_count >= 5000
ORDER BY average_rating DESC NULLS FIRST, ratings_count DESC, book_id LIMIT 10
"""

MOST_POPULAR_SQL = """
SELECT title, authors, ratings_count, average_rating::DOUBLE AS average_rating
FROM books ORDER BY ratings_count DESC NULLS FIRST, book_id LIMIT 10
"""
