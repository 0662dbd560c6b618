"""DuckDB reference queries for the rollup reports."""

from starshelf.functions.shared_sql import mean

AUTHOR_FACT_STATS_SQL = f"""
WITH credits AS (
    SELECT DISTINCT book_id, source_book_id, trim(unnest(string_split(authors, ',')), ' ') AS author
    FROM books
)
SELECT author, count(DISTINCT c.book_id) AS books_count, count(rating) AS ratings_count,
       count(DISTINCT user_id) AS readers, {mean("rating")} AS avg_rating
FROM credits AS c LEFT JOIN fact_rating AS f ON f.book_id = c.source_book_id
WHERE author <> '' GROUP BY author
"""

WORK_RATING_ROLLUP_SQL = f"""
WITH works AS (SELECT work_id, count(*) AS editions FROM books WHERE work_id NOT NULL GROUP BY ALL),
per_reader AS (
    SELECT work_id, user_id, max(rating) AS best
    FROM books AS b JOIN fact_rating AS f ON f.book_id = b.source_book_id GROUP BY ALL
)
SELECT work_id, editions, count(user_id) AS readers, {mean("best")} AS avg_rating
FROM works LEFT JOIN per_reader USING (work_id) GROUP BY ALL
"""

RATINGS_BY_LANGUAGE_DECADE_SQL = f"""
SELECT ['language_decade', 'language', 'decade', 'total'][1 + grouping(language_code, decade)]
           AS grain,
       language_code, decade, count(*) AS ratings_count, count(DISTINCT user_id) AS readers,
       {mean("rating")} AS avg_rating
FROM (
    SELECT language_code, floor(original_publication_year / 10)::BIGINT * 10 AS decade, f.*
    FROM books AS b JOIN fact_rating AS f ON f.book_id = b.source_book_id
)
GROUP BY CUBE (language_code, decade) HAVING count(*) > 0
"""
