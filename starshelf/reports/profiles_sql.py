"""DuckDB reference queries for the rating profile reports."""

from starshelf.functions.shared_sql import mean

BOOK_RATING_PROFILE_SQL = """
SELECT book_id, count(*) AS ratings_count,
       count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5,
       median(rating::DOUBLE) AS median_rating, stddev_pop(rating) AS stddev_rating
FROM fact_rating GROUP BY book_id
"""

USER_RATING_PROFILE_SQL = f"""
SELECT user_id, count(*) AS ratings_given, {mean("rating")} AS avg_rating_given,
       count(*) FILTER (rating > their_sum / nullif(their_count, 0)) AS above_others,
       count(*) FILTER (rating < their_sum / nullif(their_count, 0)) AS below_others,
       count(*) FILTER (rating = their_sum / nullif(their_count, 0)) AS equal_to_others,
       count(*) FILTER (their_count = 0) AS sole_ratings
FROM (
    SELECT *, sum(rating) OVER book - rating AS their_sum, count(*) OVER book - 1 AS their_count
    FROM fact_rating WINDOW book AS (PARTITION BY book_id)
)
GROUP BY user_id
"""

POPULARITY_DECILES_SQL = """
WITH counted AS (
    SELECT 'book' AS subject, book_id AS id, count(*) AS n FROM fact_rating GROUP BY book_id
    UNION ALL SELECT 'user', user_id, count(*) FROM fact_rating GROUP BY user_id
), placed AS (
    SELECT *, 1 + 10 * (row_number() OVER (PARTITION BY subject ORDER BY n DESC, id) - 1)
                  // count(*) OVER (PARTITION BY subject) AS decile
    FROM counted
)
SELECT subject, decile::INT AS decile, count(*) AS members, sum(n)::BIGINT AS ratings_count,
       min(n) AS min_ratings, max(n) AS max_ratings,
       sum(sum(n)) OVER (PARTITION BY subject ORDER BY decile)
           / (SELECT count(*) FROM fact_rating) AS cumulative_share
FROM placed GROUP BY subject, decile
"""
