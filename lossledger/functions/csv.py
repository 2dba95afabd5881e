"""Parse CSV lines whose schema varies from file to file.

``from_csv`` requires a single schema for all rows and pads or truncates lines to fit it, so it can
neither use per-file headers nor detect truncated lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_PATTERN = r'"((?:[^"]+|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'


def fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed values. Return null if a quoted field is unterminated."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, "^" + _QUOTED_PATTERN, "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    terminated_line = F.concat(line, F.lit(","))
    raw_fields = F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(
        terminated_line.rlike(rf"^(?:{_FIELD_PATTERN},)++\z"),
        F.transform(raw_fields, unquote),
    )
