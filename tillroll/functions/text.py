"""Column expressions for the text rules of invoice exports.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation and never touches Python per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a Java-style ``String.trim`` removes: every code point from
# U+0000 up to and including U+0020 (controls, tab, CR, LF and space).
WHITESPACE = "".join(chr(code) for code in range(0x21))

# A comma-separated record field: plain characters or complete "..." runs,
# ending at a comma or at the end of the line.  Possessive quantifiers keep
# the scan linear; the line must hold an even number of quotes.
BALANCED_FIELD = r'((?:[^,"]++|"[^"]*+")*+)(?:,|\z)'

# Number syntax accepted by Java's Double.parseDouble on a stripped string:
# optional sign, NaN, Infinity, decimal with optional exponent and f/d
# suffix, or a hexadecimal significand with a binary exponent.
JAVA_DOUBLE = (
    r"\A[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)\z"
)

# Integer syntax accepted by Integer.parseInt / Long.parseLong when limited
# to ASCII digits: optional sign, then one or more digits.
PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_start(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from the start only."""
    return F.ltrim(_col(c), F.lit(WHITESPACE))


def unquote(c: Column | str) -> Column:
    """Drop one enclosing pair of double quotes from a value of 2+ characters.

    Inner doubled quotes stay doubled and the value is not stripped again.
    """
    v = _col(c)
    enclosed = (F.length(v) >= 2) & v.startswith('"') & v.endswith('"')
    return F.when(enclosed, v.substr(F.lit(2), F.length(v) - 2)).otherwise(v)


def decode_utf8(c: Column | str) -> Column:
    """Decode line bytes as UTF-8; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def to_double(c: Column | str) -> Column:
    """Parse Java double syntax; NULL when the text is not a valid number.

    Spark's cast also accepts spellings such as ``nan`` or ``inf`` and strips
    extra characters, so the syntax is checked first.
    """
    v = _col(c)
    return F.when(v.rlike(JAVA_DOUBLE), v.try_cast("double"))


def to_int(c: Column | str) -> Column:
    """Parse a 32-bit integer of ASCII digits with optional sign, else NULL."""
    v = _col(c)
    return F.when(v.rlike(PLAIN_INTEGER), v.try_cast("int"))


def to_long(c: Column | str) -> Column:
    """Parse a 64-bit integer of ASCII digits with optional sign, else NULL."""
    v = _col(c)
    return F.when(v.rlike(PLAIN_INTEGER), v.try_cast("long"))


def quote_count(c: Column | str) -> Column:
    """Number of ``"`` characters in the value."""
    v = _col(c)
    return F.length(v) - F.length(F.replace(v, F.lit('"'), F.lit("")))


def balance_quotes(line: Column | str) -> Column:
    """Put a ``"`` in front of a line holding an odd number of quotes.

    A comma separates two fields when an even number of ``"`` follows it up
    to the end of the line.  With the extra quote in front, that is exactly a
    comma outside a balanced ``"..."`` run, so the fields can be found by one
    left-to-right scan.  Trailing commas are removed first: they always
    separate, and trailing empty fields are dropped anyway.
    """
    trimmed = F.rtrim(_col(line), F.lit(","))
    odd = trimmed.contains('"') & ((quote_count(trimmed) % 2) == 1)
    return F.when(odd, F.concat(F.lit('"'), trimmed)).otherwise(trimmed)


def scan_fields(balanced: Column | str) -> Column:
    """Raw field matches of a quote-balanced line.

    Lines without quotes, the large majority, are split at every comma.
    Lines with quotes are scanned with a regex of possessive quantifiers,
    linear in the line length, which reports one extra empty match at the
    end of the line.
    """
    b = _col(balanced)
    return F.when(b.contains('"'), F.regexp_extract_all(b, F.lit(BALANCED_FIELD), 1)).otherwise(
        F.split(b, ",", -1)
    )


def finish_fields(found: Column | str, balanced: Column | str, line: Column | str) -> Column:
    """Turn the raw matches of ``scan_fields`` into the record's fields.

    For scanned lines: drops the final empty match and takes the added quote
    off the first field again.  A non-empty line of only commas has no
    fields at all.
    """
    found, balanced, line = _col(found), _col(balanced), _col(line)
    n = F.greatest(F.size(found) - 1, F.lit(1))
    fields = F.slice(found, 1, n)
    first = F.element_at(fields, 1)
    added_quote = F.length(balanced) > F.length(F.rtrim(line, F.lit(",")))
    only_commas = (balanced == "") & (line != "")
    return (
        F.when(only_commas, F.array().cast("array<string>"))
        .when(~balanced.contains('"'), found)
        .when(added_quote, F.concat(F.array(first.substr(F.lit(2), F.length(first))), F.slice(fields, 2, n)))
        .otherwise(fields)
    )


def split_record(c: Column | str) -> Column:
    """Split a CSV line into fields, keeping quotes inside the fields.

    A comma separates two fields only when an even number of ``"`` follows it
    up to the end of the line; trailing empty fields are dropped.  This
    single-expression form is for small inputs and tests; ``split_fields``
    in the operators evaluates each step once per line.
    """
    balanced = balance_quotes(c)
    return finish_fields(scan_fields(balanced), balanced, c)


def java_double_text(c: Column | str) -> Column:
    """Render a double as Java's ``Double.toString`` does (15.0, 548.4, 1.0E7)."""
    return _col(c).cast("string")


def to_time(c: Column | str) -> Column:
    """Invoice date and time: ``M/D/YYYY H:MM`` or ``YYYY-MM-DD HH:MM:SS``, else NULL.

    Month, day and hour of the first form have one or two digits.  Dates that
    do not exist give NULL.
    """
    value = _col(c)
    american = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
    plain = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

    def time(pattern: str, *groups: int) -> Column:
        parts = [F.regexp_extract(value, pattern, g).cast("int") if g else F.lit(0) for g in groups]
        return F.when(value.rlike(pattern), F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)")))

    return F.coalesce(time(american, 3, 1, 2, 4, 5, 0), time(plain, 1, 2, 3, 4, 5, 6))
