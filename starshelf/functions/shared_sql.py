"""DuckDB SQL fragments for the ``*_sql`` reference queries that define each job's expected output.

The reference queries favor clarity over speed and share no code with the jobs. The tests run both
against the same tables and compare the results.
"""

VALID_RATING_PREDICATE = (
    "user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5"
)


def rounded_division_sql(numerator: str, denominator: str) -> str:
    """Return SQL for integer division rounded half up. The quotient must be non-negative."""
    return f"((2 * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator}), 0))"


def mean_in_hundredths(column: str) -> str:
    """Return a SQL aggregate for the mean times 100, rounded to an integer."""
    return rounded_division_sql(f"100 * sum({column})", f"count({column})")


def mean(column: str) -> str:
    """Return a SQL aggregate for the mean as a double, rounded to two decimal places."""
    return f"({mean_in_hundredths(column)}::DOUBLE / 100)"


def score(
    votes: str,
    mean_hundredths: str,
    prior_hundredths: str = "400",
    weight: str = "5000",
) -> str:
    """Return SQL for the Bayesian score as a double, rounded to three decimal places."""
    total = f"10 * ({weight}::HUGEINT * {prior_hundredths} + {votes}::HUGEINT * {mean_hundredths})"
    return f"({rounded_division_sql(total, f'{weight} + {votes}::HUGEINT')}::DOUBLE / 1000)"


def scored_books_sql(facts: str = "fact_rating", books: str = "books") -> str:
    """Return a query for each rated book's rating count, mean rating and Bayesian score."""
    return f"""
    SELECT b.book_id, b.source_book_id, b.title, b.authors, count(*) AS ratings_count,
           {mean("rating")} AS fact_avg_rating,
           {score("count(*)", mean_in_hundredths("rating"))} AS bayesian_score
    FROM {facts} AS f JOIN {books} AS b ON f.book_id = b.source_book_id
    GROUP BY ALL"""


def top_books_sql(facts: str = "fact_rating", books: str = "books") -> str:
    """Return a query for the top 100 rows of ``scored_books_sql`` by Bayesian score."""
    return f"""
    FROM ({scored_books_sql(facts, books)})
    ORDER BY bayesian_score DESC, ratings_count DESC, book_id LIMIT 100"""


def upserted_facts_sql(
    deliveries: str = "ratings_raw", stored: str = "fact_rating"
) -> str:
    """Return a subquery for the fact table after upserting the deliveries."""
    return f"""(
    SELECT user_id, book_id, coalesce(latest.rating, kept.rating)::SMALLINT AS rating
    FROM {stored} AS kept FULL JOIN (
        FROM {deliveries} WHERE {VALID_RATING_PREDICATE}
        QUALIFY row_number() OVER (
            PARTITION BY user_id, book_id ORDER BY load_no DESC, rating DESC) = 1
    ) AS latest USING (user_id, book_id))"""


def valid_key_deliveries_sql(deliveries: str = "books_raw") -> str:
    """Return a subquery for the catalog deliveries with no null or duplicate book ids."""
    return f"""(
    FROM {deliveries} WHERE load_no NOT IN (
        SELECT load_no FROM {deliveries}
        GROUP BY load_no, book_id HAVING book_id IS NULL OR count(*) > 1))"""


def upserted_books_sql(deliveries: str = "books_raw", stored: str = "books") -> str:
    """Return a subquery for the catalog after upserting the deliveries."""
    return f"""(
    SELECT book_id,
           first_value(source_book_id) OVER (
               PARTITION BY book_id ORDER BY load_no DESC NULLS LAST) AS source_book_id,
           site_book_id, best_book_id, work_id, books_count, isbn, isbn13, authors,
           original_publication_year, original_title, title, language_code,
           average_rating::DOUBLE AS average_rating,
           ratings_count, work_ratings_count, work_text_reviews_count
    FROM (
        FROM {stored}
        UNION ALL BY NAME SELECT *, id AS source_book_id FROM {valid_key_deliveries_sql(deliveries)}
    )
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY load_no NULLS FIRST) = 1)"""
