"""Column expressions for splitting and validating a single CSV line.

Spark's CSV parser pads short records, truncates long ones and accepts ``1e3`` or ``NaN`` as numbers, so it cannot
report why a line is malformed. These expressions make those errors detectable.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, StringType

# Possessive quantifiers prevent backtracking, so matching is linear in the line length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        field.startswith('"'),
        concat(content, regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)),
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into fields.

    Inside a quoted field, a doubled quote is an escaped quote. An unclosed quote extends to the end of the line.
    """
    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN)), _unquote
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def cast_field(field_expr: str, data_type: DataType) -> Column:
    """Cast a string SQL expression to ``data_type``.

    Empty strings become null. For numeric types, so do values that are out of range or not in plain decimal notation.
    """
    if isinstance(data_type, StringType):
        return expr(f"nullif({field_expr}, '')")
    cast_expr = f"try_cast({field_expr} as {data_type.simpleString()})"
    if isinstance(data_type, DoubleType):
        return expr(
            f"if({field_expr} rlike r'{_DECIMAL_PATTERN}' and abs({cast_expr}) < double('inf'), {cast_expr}, null)"
        )
    return expr(f"if({field_expr} rlike r'{_INTEGER_PATTERN}', {cast_expr}, null)")
