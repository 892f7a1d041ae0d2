"""Column expressions for labels, URLs and text matching."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantlytics.functions.attributes import attributes
from plantlytics.functions.columns import ColumnOrName, any_of, as_column

# JSON key of the plant's local language in translated names.
DEFAULT_LANGUAGE = "2"


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(as_column(text), F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces (not tabs), returning null if the result is empty."""
    return non_empty(F.trim(text))


def get_translation(
    name: ColumnOrName,
    languages: Sequence[str] = (DEFAULT_LANGUAGE,),
    *,
    skip_empty: bool = False,
) -> Column:
    """Return the first available translation of a JSON name, trying ``languages`` in order."""
    translations = attributes(name, *languages)
    candidates = [translations[language] for language in languages]
    return F.coalesce(*(map(non_empty, candidates) if skip_empty else candidates))


def starts_with_any(text: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether the text starts with any of the prefixes."""
    return any_of(as_column(text).startswith(prefix) for prefix in prefixes)


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword (case-insensitive, accent-sensitive)."""
    lower_text = F.lower(text)
    return any_of(lower_text.contains(keyword.lower()) for keyword in keywords)


def build_entity_url(base_url: str, entity_type: str, key: ColumnOrName) -> Column:
    """Build the URL of an entity's ERP page, returning null if the key is null."""
    return F.concat(
        F.lit(f"{base_url.rstrip('/')}/{entity_type}/"), as_column(key).cast("string")
    )


def concat_sorted_distinct(value: ColumnOrName) -> Column:
    """Aggregate distinct values in their native sort order, e.g. ``9, 10``; null if empty."""
    values = F.sort_array(F.collect_set(value)).cast("array<string>")
    return non_empty(F.array_join(values, ", "))
