"""DuckDB reference query for the denormalized ratings export."""

EXPORT_RATINGS_FLAT_SQL = """
SELECT user_id, f.book_id AS source_book_id, rating, b.book_id, title,
       string_split(authors, ',')[1] AS main_author, original_publication_year, language_code
FROM fact_rating AS f LEFT JOIN books AS b ON f.book_id = b.source_book_id
"""
