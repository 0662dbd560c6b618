"""DuckDB reference SQL for the load with foreign key enforcement."""

from starshelf.functions.shared_sql import (
    upserted_books_sql,
    upserted_facts_sql,
    valid_key_deliveries_sql,
)

ENFORCE_BOOK_REFERENCES_SQL = f"""
WITH steps AS (
    SELECT book_id, source_book_id, NULL::INT AS load_no FROM books
    UNION ALL SELECT book_id, id, load_no FROM {valid_key_deliveries_sql()}
), states AS (
    SELECT DISTINCT moment, is_after, source_book_id
    FROM steps, (SELECT DISTINCT load_no AS moment FROM steps), (VALUES (true), (false)) t(is_after)
    WHERE moment IS NOT NULL
      AND (load_no IS NULL OR load_no < moment OR (is_after AND load_no = moment))
    QUALIFY row_number() OVER (
        PARTITION BY moment, is_after, book_id ORDER BY load_no DESC NULLS LAST) = 1
), moves AS (
    SELECT source_book_id AS book_id, max(moment) AS moved_by
    FROM (SELECT source_book_id, moment FROM states GROUP BY ALL HAVING count(*) = 1)
    GROUP BY 1
), known AS (SELECT DISTINCT source_book_id FROM {upserted_books_sql()})
SELECT user_id, book_id, rating, source_book_id IS NULL AS held, moved_by
FROM {upserted_facts_sql()} LEFT JOIN moves USING (book_id) LEFT JOIN known ON book_id = source_book_id
"""
