"""Column expressions for parsing CSV lines with an unknown number of fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    substr,
    substring,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep the match iterative, so a long field cannot overflow the stack.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"({_QUOTED}|[^,]*+),"


def clean_line(line: Column) -> Column:
    """Strip one leading byte-order mark and any trailing carriage returns."""
    return rtrim(
        when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line),
        lit("\r"),
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, removing enclosing quotes and unescaping doubled quotes. Whitespace is not trimmed.

    Quotes that do not enclose a whole field are treated as literal text.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    return when(
        field.rlike(rf"\A{_QUOTED}\z"), replace(content, lit('""'), lit('"'))
    ).otherwise(field)
