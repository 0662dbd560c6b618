"""DuckDB reference SQL for the clustered copies, whose results must match the source table's."""

from starshelf.functions.shared_sql import VALID_RATING_PREDICATE, upserted_facts_sql

from starshelf.reports.leaderboards_sql import MOST_ACTIVE_USERS_SQL

CLUSTER_FACTS_BY_BOOK_SQL = """
SELECT b.book_id, source_book_id, count(*) AS ratings_count, sum(rating)::BIGINT AS rating_sum
FROM books AS b JOIN fact_rating AS f ON f.book_id = b.source_book_id GROUP BY ALL
"""

CLUSTER_FACTS_BY_USER_SQL = (
    f"FROM fact_rating SEMI JOIN ({MOST_ACTIVE_USERS_SQL}) USING (user_id)"
)

WAREHOUSE_LOOKUP_SQL = " UNION ALL ".join(f"""
    SELECT '{side}' AS lookup, * FROM {upserted_facts_sql()} WHERE {side}_id IN (
        SELECT {side}_id FROM ratings_raw
        WHERE {VALID_RATING_PREDICATE} AND load_no = (SELECT max(load_no) FROM ratings_raw)
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)""" for side in ("book", "user"))
