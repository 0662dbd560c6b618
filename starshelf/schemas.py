"""Explicit schemas for the warehouse tables and their incoming data.

A rating's ``book_id`` refers to ``books.source_book_id``, not to ``books.book_id``.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_BOOK_ATTRIBUTES = {
    "site_book_id": LongType(),
    "best_book_id": LongType(),
    "work_id": LongType(),
    "books_count": LongType(),
    "isbn": StringType(),
    "isbn13": StringType(),
    "authors": StringType(),
    "original_publication_year": IntegerType(),
    "original_title": StringType(),
    "title": StringType(),
    "language_code": StringType(),
    "average_rating": DecimalType(3, 2),
    "ratings_count": LongType(),
    "work_ratings_count": LongType(),
    "work_text_reviews_count": LongType(),
}

BOOK_ATTRIBUTES = list(_BOOK_ATTRIBUTES)
# Lineage columns: the typed deliveries, if any, that set a stored book's attributes and source id.
BOOK_ORIGINS = ["inserted_by", "updated_by"]
RATING_KEY = ["user_id", "book_id"]
RATING_COLUMNS = [*RATING_KEY, "rating"]

BOOKS = _build_schema(book_id=LongType(), source_book_id=LongType(), **_BOOK_ATTRIBUTES)
FACT_RATING = _build_schema(user_id=LongType(), book_id=LongType(), rating=ShortType())
RATINGS_STAGING = _build_schema(
    user_id=LongType(), book_id=LongType(), rating=IntegerType()
)

BOOK_DELIVERIES = _build_schema(
    id=LongType(),
    book_id=LongType(),
    **_BOOK_ATTRIBUTES,
    cover_url=StringType(),
    load_no=IntegerType(),
)
RATING_DELIVERIES = _build_schema(
    user_id=LongType(),
    book_id=LongType(),
    rating=IntegerType(),
    load_no=IntegerType(),
    rated_at=TimestampNTZType(),
)
CSV_RECORDS = _build_schema(
    file_id=LongType(), record_no=LongType(), record_text=StringType()
)
SCORE_PRIORS = _build_schema(
    prior_id=LongType(), prior_mean=DecimalType(3, 2), prior_weight=IntegerType()
)
