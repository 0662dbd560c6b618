"""Column expressions for titles and author lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    lit,
    lower,
    regexp_replace,
    split,
    substring_index,
    transform,
    trim,
)


def is_missing(text: Column) -> Column:
    """Check whether the text is null or empty. Whitespace counts as present."""
    return text.isNull() | (text == "")


def first_author(authors: Column) -> Column:
    """Return the text before the first comma, without trimming."""
    return substring_index(authors, ",", 1)


def split_authors(authors: Column) -> Column:
    """Split a comma-separated author list into distinct, trimmed, non-empty names."""
    names = transform(split(authors, ","), lambda name: trim(name))
    return array_distinct(array_remove(names, ""))


def normalize_text(text: Column) -> Column:
    """Lowercase the text, collapse repeated spaces and trim it."""
    return trim(regexp_replace(lower(text), " {2,}", " "))


def book_label(title: Column, authors: Column) -> Column:
    """Chart label such as ``Alpha — Ana Roe``; null if either part is."""
    return concat(title, lit(" — "), first_author(authors))


def value_label(count: Column, mean: Column) -> Column:
    """Build a chart label such as ``3 • 4.30``. The decimal ``mean`` keeps its trailing zeros."""
    return concat(count.cast("string"), lit(" • "), mean.cast("string"))
