"""Split CSV text stored in a column.

``from_csv`` maps fields by position to a fixed schema. Input files can have any column order and extra columns,
so fields are split into an array here and then looked up by the position of their name in the header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a field and its leading comma. Possessive quantifiers prevent backtracking and stack overflow on long fields.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"?+[^,]*+|[^,]*+)'
_OUTER_QUOTES_PATTERN = r'\A"|"\z'


def split_csv_lines(text: Column) -> Column:
    """Split file contents into lines, removing line endings and any leading byte order mark."""
    return F.split(
        F.replace(F.ltrim(text, F.lit(BYTE_ORDER_MARK)), F.lit("\r\n"), F.lit("\n")),
        "\n",
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _OUTER_QUOTES_PATTERN, ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
