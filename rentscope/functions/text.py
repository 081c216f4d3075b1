"""Text helpers for place names and labels, all as JVM-side Column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that start a new word for title case: whitespace and ASCII punctuation except the
# apostrophe, so "MOUNT COOT-THA" becomes "Mount Coot-Tha" and "O'BRIEN" becomes "O'brien".
WORD_BREAK_CLASS = r"[\s!-&(-/:-@\[-`{-~]"
_WORD_BODY_CLASS = r"[^\s!-&(-/:-@\[-`{-~]"

# Outer whitespace as Python's str.strip sees it: ASCII whitespace, the information separators,
# NEL, and every Unicode space, line and paragraph separator.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u2028\u2029\u202f\u205f\u3000")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Lower-case everything, then upper-case each letter that starts the text or follows
    whitespace or ASCII punctuation other than the apostrophe. NULL stays NULL.

    Spark's ``initcap`` only breaks words at spaces, which would give ``Coot-tha``.
    """
    tokens = F.regexp_extract_all(
        F.lower(_col(c)), F.lit(f"{WORD_BREAK_CLASS}*{_WORD_BODY_CLASS}*"), 0
    )

    def cap(token: Column) -> Column:
        lead = F.regexp_extract(token, f"^{WORD_BREAK_CLASS}*", 0)
        body = F.substring(token, F.length(lead) + 1, 1 << 30)
        return F.concat(lead, F.upper(F.substring(body, 1, 1)), F.substring(body, 2, 1 << 30))

    return F.when(_col(c).isNotNull(), F.array_join(F.transform(tokens, cap), ""))


def trim_spaces(c: Column | str) -> Column:
    """Remove outer U+0020 spaces only, as SQL ``TRIM`` does; tabs are kept."""
    return F.trim(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove all outer whitespace, Unicode spaces and tabs included (no regex: ``btrim``)."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def first_digit_run(c: Column | str) -> Column:
    """The first run of ASCII digits in the text, or NULL when there is none."""
    return F.regexp_substr(_col(c), F.lit(r"[0-9]+"))


def postcode_in_range(c: Column | str, low: int = 4000, high: int = 4179) -> Column:
    """True when the text holds no digit, or its first digit run, read as a number, lies in
    ``low..high``. NULL text passes. The check sees the raw text, before any cleaning."""
    digits = first_digit_run(c)
    number = digits.try_cast("decimal(38,0)")
    return digits.isNull() | F.coalesce(number.between(low, high), F.lit(False))


def strip_postcode(c: Column | str) -> Column:
    """Remove every ``(digits)`` group together with the whitespace before it, then trim."""
    return F.trim(F.regexp_replace(_col(c), r"\s*\([0-9]+\)", ""))


def strip_state_qualifier(c: Column | str, qualifier: str = "(Qld)") -> Column:
    """Remove each exact-case state qualifier such as ``(Qld)`` with the whitespace before it."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in qualifier)
    return F.trim(F.regexp_replace(_col(c), r"\s*" + escaped, ""))


def apply_aliases(c: Column | str, aliases: Mapping[str, str]) -> Column:
    """Replace whole values that exactly equal an alias key (case-sensitive)."""
    out = _col(c)
    expr = None
    for source, target in aliases.items():
        expr = (F.when(out == source, F.lit(target)) if expr is None
                else expr.when(out == source, F.lit(target)))
    return out if expr is None else expr.otherwise(out)


def match_key(c: Column | str) -> Column:
    """Join key that ignores case and outer spaces."""
    return F.lower(F.trim(_col(c)))
