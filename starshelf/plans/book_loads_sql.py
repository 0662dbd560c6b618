"""DuckDB SQL equivalents of the catalogue loads."""

from starshelf.functions.shared_sql import upserted_books_sql
from starshelf.sources.csv_records import BOOK_FEED
from starshelf.sources.csv_records_sql import headers, records, required_columns_sql

_SAMPLE_FEED = BOOK_FEED.without("id")

BOOK_FILE_CTES = f"""
book_records AS MATERIALIZED {records("books_csv", BOOK_FEED)},
book_files AS (
    SELECT file_id, count(record_no) AS data_records,
           CASE WHEN NOT list_has_all(header, {required_columns_sql(BOOK_FEED)}) THEN 'bad_header'
                WHEN count(problem) > 0 THEN 'bad_record'
                WHEN count(DISTINCT book_id) < count(record_no) THEN 'bad_key'
                ELSE 'merged' END AS status
    FROM {headers("books_csv")} LEFT JOIN book_records USING (file_id) GROUP BY file_id, header
),
merged_books AS (
    SELECT *, file_id AS load_no
    FROM book_records JOIN book_files USING (file_id) WHERE status = 'merged'
)"""

LOAD_BOOKS_SQL = f"WITH {BOOK_FILE_CTES} FROM {upserted_books_sql('merged_books')}"

LOAD_BOOKS_AUDIT_SQL = f"""
WITH {BOOK_FILE_CTES}
SELECT file_id, status,
       CASE WHEN status IN ('merged', 'bad_key') THEN data_records END AS staged_rows,
       (SELECT count(*) FROM (
           SELECT book_id FROM books
           UNION SELECT book_id FROM merged_books WHERE load_no <= book_files.file_id
       )) AS total_rows
FROM book_files
"""

LOAD_BOOKS_SAMPLE_SQL = f"""
WITH head AS MATERIALIZED (
    FROM {records("books_csv", _SAMPLE_FEED)} JOIN {headers("books_csv")} USING (file_id)
    WHERE file_id = (SELECT min(file_id) FROM books_csv) ORDER BY record_no LIMIT 10
), faults AS (
    FROM (SELECT *, count(*) OVER (PARTITION BY book_id) AS copies FROM head)
    WHERE NOT list_has_all(header, {required_columns_sql(_SAMPLE_FEED)}) OR problem IS NOT NULL
       OR book_id IS NULL OR copies > 1 OR book_id IN (SELECT book_id FROM books)
)
SELECT * REPLACE (average_rating::DOUBLE AS average_rating) FROM (
    FROM books UNION ALL BY NAME
    SELECT * EXCLUDE (file_id, record_no, problem, header) FROM head WHERE NOT EXISTS (FROM faults)
)
"""
