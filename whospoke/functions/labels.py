"""Speaker-label normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around annotated names: the characters Python's str.strip()
# removes (ASCII controls 9-13 and 28-31, space, NEL, no-break space, the Unicode
# space separators U+2000-U+200A and the other Unicode spaces below).
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
_CLASS = "".join(f"\\x{{{ord(c):04X}}}" for c in WHITE_SPACE)
_TRIM_PATTERN = f"^[{_CLASS}]+|[{_CLASS}]+$"


def strip_white(raw: Column) -> Column:
    """Remove leading and trailing white space, Unicode-aware (not only ' ')."""
    return F.regexp_replace(raw, _TRIM_PATTERN, "")


def clean_label(raw: Column) -> Column:
    """Canonical speaker label of an annotated name: trimmed and lower case."""
    return F.lower(strip_white(raw))


def diarizer_label(raw: Column) -> Column:
    """Diarizer tag as a label: each space becomes '_', case kept."""
    return F.regexp_replace(raw, " ", "_")
