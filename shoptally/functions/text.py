"""Text normalisation and identifier generation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    overlay,
    sha1,
    substring,
    translate,
    trim,
)

# UUID hyphens by position. Two entries also set the version and variant digits.
_UUID_SEPARATORS = {9: "-", 14: "-8", 19: "-a", 24: "-"}


def normalise_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters only, since other casing is locale-dependent."""
    return translate(trim(text), ascii_uppercase, ascii_lowercase)


def concat_key(*columns: str) -> Column:
    """Concatenate one or more columns into a `|`-delimited string key."""
    return concat_ws("|", *(col(column).cast("string") for column in columns))


def stable_uuid(namespace: str, *parts: Column) -> Column:
    """Hash `parts` into a deterministic version 8 UUID, so task retries produce the same id."""
    digest = sha1(
        concat_ws("|", lit(namespace), *(part.cast("string") for part in parts))
    )
    uuid = substring(digest, 1, 36)
    for position, separator in _UUID_SEPARATORS.items():
        uuid = overlay(uuid, lit(separator), position)
    return uuid
