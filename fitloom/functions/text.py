"""Feature extraction from phone numbers, URLs and free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    locate,
    lower,
    regexp_extract,
    regexp_extract_all,
    substring,
    when,
)

AREA_CODE_LENGTH = 3
MIN_TERM_LENGTH = 3

# Domain extensions in priority order, and the fallback categories for other extensions and missing websites.
EXTENSIONS = ("org", "net", "com")
OTHER_EXTENSION, NO_WEBSITE = "other", "none"


def area_code(phone_number: Column) -> Column:
    """Return the first three characters of the phone number, without validating them."""
    return substring(phone_number, 1, AREA_CODE_LENGTH)


def loose_extension(website: Column) -> Column:
    """Return the highest-priority extension that occurs as a substring after the first character."""
    result = when(website.isNull(), NO_WEBSITE)
    for extension in EXTENSIONS:
        result = result.when(locate(extension, website, 2) > 0, extension)
    return result.otherwise(OTHER_EXTENSION)


def strict_extension(website: Column) -> Column:
    """Return the extension matching the host's top-level domain, ignoring case, scheme, port and path."""
    host = regexp_extract(lower(website), r"\A(?:[a-z]++://)?([^/?#:]*+)", 1)
    result = when(website.isNull(), NO_WEBSITE)
    for extension in EXTENSIONS:
        result = result.when(host.endswith(f".{extension}"), extension)
    return result.otherwise(OTHER_EXTENSION)


def terms(text: Column) -> Column:
    """Lowercase the text and split it on ASCII whitespace, keeping terms of at least three code points."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(rf"\S{{{MIN_TERM_LENGTH},}}+"), 0
    )
