"""How the warehouse writes and reads CSV, so that every value survives.

An unquoted empty field is NULL and a quoted one an empty string.  Quotes inside
quoted fields are doubled, and such fields may hold line breaks.
"""

# No value holds this noncharacter, so no text is taken for NULL.
_NO_NULL_TEXT = "\ufdd0"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}

CSV_WRITE = _COMMON | {"emptyValue": '""', "nullValue": ""}

# A value that its column cannot hold, or a header that names other columns, fails the read.
CSV_READ = _COMMON | {"emptyValue": "", "nullValue": _NO_NULL_TEXT, "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
