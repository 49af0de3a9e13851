"""Sanitise place names for use in file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace

# Slash, backslash, ASCII whitespace and colon.
SEPARATORS = r"[/\\\s:]"


def sanitize(name: Column | str) -> Column:
    """Convert an API place name to its stored form, replacing each separator with an underscore."""
    return regexp_replace(name, SEPARATORS, "_")


def slug(name: Column | str) -> Column:
    """Convert a catalogue name to its bronze file name: lowercase, with underscores for spaces."""
    return lower(replace(name, lit(" "), lit("_")))
