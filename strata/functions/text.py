"""Text cleaning expressions.

Java regular expressions in Spark treat ``\\s`` as ASCII white space unless the ``(?U)`` flag
is set; with it, ``\\s`` matches every Unicode White_Space character (tabs, no-break spaces,
ideographic spaces ...), which is what trimming of landed text needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (what ``(?U)\s`` matches): tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark, the spaces
# U+2000 to U+200A, line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; case is kept.

    A character-set trim, not a regular expression: it runs once per value in generated code.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def clean_text(c: Column) -> Column:
    """Trim outer white space and turn blank text into NULL."""
    t = trim_unicode(c)
    return F.when(F.length(t) > 0, t)


def matches(c: Column, pattern: str) -> Column:
    """Full-pattern regex test with Unicode character classes; NULL stays NULL."""
    return c.rlike("(?U)" + pattern)
