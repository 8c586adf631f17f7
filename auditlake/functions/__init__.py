"""Column expressions used by the operators; all are JVM-side built-ins."""

from auditlake.functions.text import (
    blank_to_null,
    ceil_day,
    display_name,
    has_text,
    midnight,
    parse_date,
    parse_int,
)
from auditlake.functions.base64 import decode_base64_lenient, encode_base64, transcode_columns
