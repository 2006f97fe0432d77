"""Parse CSV text stored in a string column (RFC 4180).

Records end in LF or CRLF. A double-quoted field may contain commas, line breaks and doubled quotes; a
quote anywhere else makes the record malformed. Backslashes are not escape characters.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    transform,
    when,
)

# All quantifiers are possessive, so matching takes linear time and constant stack space for any field length.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",\n]*+)'
_VALID_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_RECORD = r'(?!\z)((?:[^"\r\n]++|\r(?!\n)|"[^"]*+"?+)*+)(?:\r?\n|\z)'


def split_records(content: Column) -> Column:
    """Split file content into records without line terminators. An unclosed quote consumes the rest of the file."""
    return regexp_extract_all(content, lit(_NEXT_RECORD), 1)


def first_record(content: Column) -> Column:
    """Return the header record, or null if the file is empty."""
    return when(content != "", regexp_extract(content, _NEXT_RECORD, 1))


def has_field_count(content: Column, num_fields: Column) -> Column:
    """Check that every record has valid quoting and ``num_fields`` fields, without splitting the file."""
    record_pattern = concat(
        lit(f"{_FIELD}(?:,{_FIELD}){{"),
        (num_fields - 1).cast("string"),
        lit(r"}+(?:\r?\n|\z)"),
    )
    return rlike(content, concat(lit(r"\A(?:"), record_pattern, lit(r")*+\z")))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Return null if its quoting is malformed."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    unquoted_case = when(~record.contains('"'), split(record, ","))
    return unquoted_case.when(record.rlike(_VALID_RECORD), transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)
