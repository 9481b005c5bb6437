"""Readers that turn a text field into a 32-bit integer column.

Two dialects exist because the two historical pipelines read numbers
differently:

* ``lenient_int`` follows the legacy (non-ANSI) string-to-int cast: control
  characters and spaces are trimmed, a decimal part is truncated, and
  anything unreadable becomes NULL.
* ``strict_int`` follows ``Integer.parseInt`` after ``String.strip``: white
  space is trimmed, a blank field is 0, and anything but an optionally signed
  run of ASCII digits within range is NULL (the caller reports it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the lenient reader trims at both ends: U+0000 to U+0020 and U+007F.
LENIENT_TRIM = "".join(chr(c) for c in range(0x00, 0x21)) + "\x7f"

# Java's white space (Character.isWhitespace), trimmed by the strict reader:
# tab, LF, VT, FF, CR, U+001C-U+001F, space, and the Unicode space, line and
# paragraph separators except the no-break spaces U+00A0, U+2007 and U+202F.
JAVA_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2008\u2009\u200a"
    "\u2028\u2029\u205f\u3000"
)

# Text around a decimal point that the lenient reader accepts: the ends may
# hold trimmable characters, then an optional sign, digits, a dot and digits.
# It is rewritten to "sign 0 digits" so that ".5" and "+." read as 0.
_LENIENT_DECIMAL = r"^(?<lead>[\x00-\x20\x7f]*[+-]?)(?<digits>[0-9]*)\.[0-9]*(?<trail>[\x00-\x20\x7f]*)\z"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(field: Column | str) -> Column:
    """Integer part of a ``[+-]digits[.digits]`` field, trimmed, else NULL.

    Empty or missing fields, other text and values outside the 32-bit range
    give NULL.  ``try_cast`` trims exactly the characters the legacy cast
    trimmed (U+0000 to U+0020 and U+007F) and accepts only a signed run of
    ASCII digits in range, so a field without a dot goes straight to it; a
    field with a dot is first rewritten to its integer part.
    """
    f = _col(field)
    integral = F.regexp_replace(f, _LENIENT_DECIMAL, "${lead}0${digits}${trail}")
    return F.when(f.contains("."), integral).otherwise(f).try_cast("int")


def strict_int(field: Column | str) -> Column:
    """Blank (or absent) gives 0; a signed ASCII integer in range its value; else NULL.

    After trimming Java's white space, the text must start with a sign or
    digit and end with a digit; ``try_cast`` then rejects any other
    character inside and any value out of range.  (The end test keeps out
    control characters, which ``try_cast`` would trim but ``Integer.parseInt``
    rejects.)  A field that starts and ends with a digit has nothing to trim.
    """
    f = _col(field)
    plain = f.substr(1, 1).between("0", "9") & f.substr(-1, 1).between("0", "9")
    t = F.trim(F.coalesce(f, F.lit("")), F.lit(JAVA_WHITESPACE))
    first = t.substr(1, 1)
    last = t.substr(F.length(t), F.lit(1))
    ends_ok = (first.between("0", "9") | first.isin("+", "-")) & last.between("0", "9")
    return F.when(plain, f.try_cast("int")).when(t == "", F.lit(0)).when(ends_ok, t.try_cast("int"))
