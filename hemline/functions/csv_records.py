"""Parse and format RFC 4180 CSV records stored in a string column.

``from_csv`` requires a single schema for all rows and cannot distinguish a missing field from an empty one.
Use these expressions when each file has its own header and the field count matters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemline.functions.text import empty_to_null

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_OPEN_QUOTE = '"[^"]*+(?:""[^"]*+)*+'
_FIELD = f',((?:{_OPEN_QUOTE}")?+[^,]*+)'
_UNCLOSED_RECORD = rf'\A(?:(?:{_OPEN_QUOTE}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE}\z'
_NAME_SEPARATOR = "[^a-z0-9]+"


def split_record(record: Column | str) -> Column:
    """Split a record into fields, preserving quotes. An empty record yields an empty array."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)
    return F.when(F.octet_length(record) > 0, fields).otherwise(F.array())


def ends_inside_quotes(line: Column) -> Column:
    """Return true if the last field of the line has an unclosed quote."""
    return line.rlike(_UNCLOSED_RECORD)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape its value. Empty values become null."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return empty_to_null(F.when(is_quoted, unescaped).otherwise(field))


def quote(value: Column) -> Column:
    """Format a value as a CSV field, quoting it only when necessary."""
    escaped = F.concat(
        F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(value.rlike(r'[",\r\n]'), escaped).otherwise(value)


def standard_name(name: str) -> str:
    """``' Colour--Group (Name)'`` as ``colour_group_name``."""
    return re.sub(_NAME_SEPARATOR, "_", name.lower()).strip("_")


def header_names(header: Column | str) -> Column:
    """Split a header into column names normalized as in :func:`standard_name`, ignoring a leading byte-order mark."""
    fields = split_record(F.regexp_replace(header, "\\A\ufeff", ""))
    return F.transform(
        fields,
        lambda name: F.btrim(
            F.regexp_replace(F.lower(name), _NAME_SEPARATOR, "_"), F.lit("_")
        ),
    )
