"""DuckDB reference SQL for the end-to-end warehouse pipelines."""

from starshelf.functions.shared_sql import (
    top_books_sql,
    upserted_books_sql,
    upserted_facts_sql,
)
from starshelf.plans.book_loads_sql import BOOK_FILE_CTES
from starshelf.plans.rating_loads_sql import RATING_FILE_CTES

_TABLES = {
    "books": "FROM books",
    "books_stg": "FROM books WHERE false",
    "fact_rating": "FROM fact_rating",
    "ratings_stg": "SELECT * REPLACE (rating::INT AS rating) FROM fact_rating WHERE false",
}

CREATE_WAREHOUSE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name,
           lower(column_type).replace('varchar', 'string').replace('integer', 'int') AS data_type,
           (SELECT count(*) FROM ({query})) AS table_rows
    FROM (DESCRIBE {query})""" for name, query in _TABLES.items())

_INITIAL_FACTS = upserted_facts_sql(
    "merged_ratings", stored="(FROM fact_rating WHERE false)"
)
_INITIAL_BOOKS = upserted_books_sql("merged_books", stored="(FROM books WHERE false)")

WAREHOUSE_BUILD_SQL = f"WITH {BOOK_FILE_CTES}, {RATING_FILE_CTES} {top_books_sql(_INITIAL_FACTS, _INITIAL_BOOKS)}"

WAREHOUSE_REFRESH_SQL = top_books_sql(upserted_facts_sql(), upserted_books_sql())
