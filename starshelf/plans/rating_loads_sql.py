"""DuckDB reference SQL for the rating loads."""

from starshelf.functions.shared_sql import VALID_RATING_PREDICATE, upserted_facts_sql
from starshelf.sources.csv_records import RATING_FEED
from starshelf.sources.csv_records_sql import headers, records

_HAS_NULL = "(user_id IS NULL OR book_id IS NULL OR rating IS NULL)"

RATING_FILE_CTES = f"""
rating_records AS MATERIALIZED {records("ratings_csv", RATING_FEED)},
rating_files AS (
    SELECT file_id, count(record_no) AS data_records,
           count(record_no) FILTER ({VALID_RATING_PREDICATE}) AS kept,
           count(record_no) FILTER ({_HAS_NULL}) AS incomplete,
           CASE WHEN list_sort(header) <> ['book_id', 'rating', 'user_id'] THEN 'bad_header'
                WHEN count(problem) > 0 THEN 'bad_record' ELSE 'merged' END AS status
    FROM {headers("ratings_csv")} LEFT JOIN rating_records USING (file_id) GROUP BY file_id, header
),
merged_ratings AS (
    SELECT user_id, book_id, rating, file_id AS load_no
    FROM rating_records JOIN rating_files USING (file_id) WHERE status = 'merged' AND {VALID_RATING_PREDICATE}
)"""

LOAD_RATINGS_SQL = (
    f"WITH {RATING_FILE_CTES} FROM {upserted_facts_sql('merged_ratings')}"
)

LOAD_RATINGS_AUDIT_SQL = f"""
WITH {RATING_FILE_CTES}
SELECT file_id, status,
       CASE WHEN status = 'merged' THEN kept END AS staged_rows,
       CASE WHEN status = 'merged' THEN incomplete END AS dropped_nulls,
       data_records - staged_rows - dropped_nulls AS dropped_out_of_range,
       (SELECT count(*) FROM (
           SELECT user_id, book_id FROM fact_rating
           UNION SELECT user_id, book_id FROM merged_ratings WHERE load_no <= rating_files.file_id
       )) AS total_rows
FROM rating_files
"""

RATINGS_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN {_HAS_NULL} THEN 'null_value' ELSE 'out_of_range' END AS reason
FROM ratings_raw WHERE ({VALID_RATING_PREDICATE}) IS NOT TRUE
"""
