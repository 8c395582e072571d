"""Text expressions that behave like Python's string methods, kept in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII controls 9-13 and 28-31,
# the space, NEL, no-break space and the Unicode space separators.
PY_SPACE = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
            "\\u2028\\u2029\\u202F\\u205F\\u3000]")


def strip_ws(col: Column) -> Column:
    """``str.strip()``: drop leading and trailing white space."""
    return F.regexp_replace(col, f"^{PY_SPACE}+|{PY_SPACE}+$", "")


def collapse_ws(col: Column) -> Column:
    """Turn each run of white space into one space."""
    return F.regexp_replace(col, f"{PY_SPACE}+", " ")


def strip_chars(col: Column, chars: str) -> Column:
    """``str.strip(chars)`` for a set of plain characters."""
    cls = "[" + "".join("\\" + c for c in chars) + "]"
    return F.regexp_replace(col, f"^{cls}+|{cls}+$", "")


def title_case(col: Column) -> Column:
    """Title case by letters: a letter is upper case when the character before it
    is not a letter (or it comes first), otherwise lower case.

    Unlike SQL ``initcap`` this also capitalizes after hyphens, digits and
    apostrophes ("urbana-champaign" -> "Urbana-Champaign"). The text is cut into
    runs of letters and runs of other characters; each letter run gets its first
    letter raised and the rest lowered, so every token is handled on its own. A
    letter whose other case is longer than one character ("ß", "İ") stays as it
    is, so the length of the text never changes.
    """
    tokens = F.regexp_extract_all(col, F.lit("(\\p{L}+|\\P{L}+)"), 1)

    def case(t: Column) -> Column:
        first = F.substring(t, 1, 1)
        up = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first)
        # A run of letters holds no combining dot, so each one found here comes from lowering "İ".
        rest = F.replace(F.lower(F.substring(t, 2, 1 << 30)), F.lit("i\u0307"), F.lit("\u0130"))
        return F.when(t.rlike("^\\p{L}"), F.concat(up, rest)).otherwise(t)

    return F.array_join(F.transform(tokens, case), "")


def unicode_title_case(col: Column) -> Column:
    """``str.title()``: a cased character takes its title-case form when it comes first or
    after a character without case, otherwise its lower-case form.

    Characters without case, such as those of Chinese, separate words like spaces do. Forms
    may be longer than one character ("ß" becomes "Ss"), and a capital sigma that ends a
    word becomes "ς".
    """
    cased = "\\p{IsLowercase}\\p{IsUppercase}\\p{Lt}"
    tokens = F.regexp_extract_all(col, F.lit(f"([{cased}]+|[^{cased}]+)"), 1)

    def case(t: Column) -> Column:
        first = F.substring(t, 1, 1)
        rest = F.substring(F.lower(t), F.length(F.lower(first)) + 1, F.length(t) * 3)
        return F.when(t.rlike(f"^[{cased}]"), F.concat(F.initcap(first), rest)).otherwise(t)

    return F.array_join(F.transform(tokens, case), "")


def lower_of(col: Column) -> Column:
    """Turn every whole word "Of" into "of" (university names)."""
    return F.regexp_replace(col, "(?U)\\bOf\\b", "of")


def full_match_ci(col: Column, pattern: str) -> Column:
    """Case-insensitive full match of a Java regular expression."""
    return col.rlike(f"(?i)^(?:{pattern})$")
