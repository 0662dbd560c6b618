"""DuckDB reference SQL for the incremental aggregates: a full recompute over the final facts."""

from starshelf.functions.shared_sql import upserted_facts_sql, mean

BOOK_STATS_INCREMENTAL_SQL = f"""
SELECT book_id, count(*) AS ratings_count, sum(rating)::BIGINT AS rating_sum,
       {mean("rating")} AS avg_rating
FROM {upserted_facts_sql()} GROUP BY book_id
"""
