"""Column expressions that split text into lower-cased words.

Words are the non-empty pieces between runs of separator characters.  Two
separator sets are offered:

* ``"unicode"``: ASCII punctuation, every Unicode White_Space character and
  the information separators U+001C to U+001F (the set that Python's
  ``str.split()`` treats as blanks).
* ``"ascii"``: ASCII punctuation and the six ASCII white-space characters
  only, so that U+00A0 or U+2003 stay inside words.

Everything is a built-in Spark expression (Java regular expressions), so the
work stays inside generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation in Java regex: the 32 characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = r"\p{Punct}"
# Unicode White_Space plus U+001C..U+001F.
UNICODE_BLANKS = r"\p{IsWhite_Space}\x{1C}-\x{1F}"
# Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_BLANKS = r" \t\n\x{0B}\f\r"

SEPARATORS = {
    "unicode": f"[{ASCII_PUNCTUATION}{UNICODE_BLANKS}]+",
    "ascii": f"[{ASCII_PUNCTUATION}{ASCII_BLANKS}]+",
}


def separator_pattern(whitespace: str = "unicode") -> str:
    """The Java regular expression matching one run of separators."""
    try:
        return SEPARATORS[whitespace]
    except KeyError:
        raise ValueError(f"whitespace must be one of {sorted(SEPARATORS)}, not {whitespace!r}") from None


def pieces(text: Column, whitespace: str = "unicode") -> Column:
    """Lower-cased pieces of ``text`` between separator runs, empty pieces included.

    Empty pieces only occur at the ends (a leading or trailing separator, or
    an empty line); callers that explode the array drop them with a cheap
    equality filter.
    """
    # Spark's lower() maps these two capitals by context or to two characters; words map each by itself.
    return F.split(F.lower(F.translate(text, "Σİ", "σi")), separator_pattern(whitespace))
