"""Base64 transport codec as column expressions.

The old transport carried free text through text-only channels as base64 and
decoded it with a lenient decoder.  Both directions are built from Spark's
vectorised ``base64``/``unbase64`` so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 64 characters of the standard alphabet plus the padding character.
_NOT_ALPHABET = r"[^A-Za-z0-9+/=]"


def encode_base64(text: Column | str) -> Column:
    """Standard padded base64 of the UTF-8 bytes, on one line.

    NULL stays NULL and '' stays ''.  Line breaks that a MIME-style encoder
    may insert are removed so long values stay on a single line.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")


def decode_base64_lenient(encoded: Column | str) -> Column:
    """Decode base64 the way the lenient transport decoder did.

    * characters outside the alphabet and '=' are skipped;
    * every four alphabet characters give three bytes;
    * the first four-character group holding '=' ends decoding: '=' counts as
      zero bits and each '=' in that group removes one of its three bytes;
    * an incomplete final group is dropped;
    * the bytes are read as UTF-8.
    """
    encoded = F.col(encoded) if isinstance(encoded, str) else encoded
    clean = F.regexp_replace(encoded, _NOT_ALPHABET, "")
    first_pad = F.instr(clean, "=")  # 1-based, 0 when there is none
    whole_groups = F.floor(F.length(clean) / 4) * 4
    pad_group_start = F.floor((first_pad - 1) / 4) * 4  # 0-based
    pad_group = F.substring(clean, pad_group_start + 1, 4)
    pad_count = F.length(pad_group) - F.length(F.regexp_replace(pad_group, "=", ""))
    # Complete groups before the padded one decode normally.
    head = F.when(first_pad == 0, F.substring(clean, 1, whole_groups)).otherwise(
        F.substring(clean, 1, pad_group_start)
    )
    head_bytes = F.unbase64(head)
    # The padded group decodes with '=' read as zero bits; it needs all four characters.
    tail_bytes = F.when(
        (first_pad > 0) & (F.length(pad_group) == 4) & (pad_count < 3),
        F.substring(F.unbase64(F.translate(pad_group, "=", "A")), 1, 3 - pad_count),
    ).otherwise(F.unhex(F.lit("")))
    return F.when(encoded.isNull(), F.lit(None).cast("string")).otherwise(
        F.decode(F.concat(head_bytes, tail_bytes), "UTF-8")
    )


def wrap_lines(text: Column | str, width: int = 76) -> Column:
    """Insert a line break after every ``width`` characters, as MIME transports do."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, f"(.{{{int(width)}}})", "$1\n")


def transcode_columns(df, columns, direction: str = "encode"):
    """Base64-encode (``direction='encode'``) or leniently decode (``'decode'``) string columns of ``df``.

    Other columns pass through unchanged; the work is one projection.
    """
    if direction not in ("encode", "decode"):
        raise ValueError("direction must be 'encode' or 'decode'")
    fn = encode_base64 if direction == "encode" else decode_base64_lenient
    wanted = set(columns)
    return df.select([fn(c).alias(c) if c in wanted else F.col(c) for c in df.columns])
