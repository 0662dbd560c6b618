"""DuckDB reference queries for the leaderboards."""

from starshelf.functions.shared_sql import mean

RATED_BOOKS = f"""(
SELECT b.book_id, source_book_id, title, authors, language_code,
       count(*) AS ratings_count, {mean("rating")} AS avg_rating
FROM books AS b JOIN fact_rating AS f ON f.book_id = b.source_book_id GROUP BY ALL)"""

USER_ACTIVITY = f"""(
SELECT user_id, count(*) AS ratings_given, {mean("rating")} AS avg_rating_given
FROM fact_rating GROUP BY ALL)"""

MOST_RATED_BOOKS_SQL = f"""
SELECT * EXCLUDE (language_code) FROM {RATED_BOOKS} ORDER BY ratings_count DESC, book_id LIMIT 10
"""

TOP_BOOKS_PER_LANGUAGE_SQL = f"""
SELECT book_id, language_code,
       row_number() OVER (
           PARTITION BY language_code ORDER BY ratings_count DESC, avg_rating DESC, book_id
       )::INT AS place,
       title, ratings_count, avg_rating
FROM {RATED_BOOKS} QUALIFY place <= 10
"""

MOST_ACTIVE_USERS_SQL = (
    f"FROM {USER_ACTIVITY} ORDER BY ratings_given DESC, user_id LIMIT 10"
)

RATING_DISTRIBUTION_SQL = (
    "SELECT rating, count(*) AS ratings_count FROM fact_rating GROUP BY ALL"
)
