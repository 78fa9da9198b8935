"""Text normalisation.

Spark's ``trim`` removes only the space character and ``initcap`` only starts words after
spaces, so the helpers here use Java regular expressions that cover tabs, non-breaking
spaces and the other Unicode separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any white space: ASCII controls, Unicode separators and the information separators.
WHITE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(_col(c), rf"^{WHITE}+|{WHITE}+$", "")


def blank_as_null(c) -> Column:
    """Trimmed text, NULL when nothing is left."""
    return F.nullif(trim_ws(c), F.lit(""))


def collapse_ws(c) -> Column:
    """Trim, collapse inner runs of white space to one space, blank → NULL."""
    return F.nullif(F.regexp_replace(trim_ws(c), rf"{WHITE}+", " "), F.lit(""))


def title_case(c) -> Column:
    """Upper-case each letter that starts the text or follows a non-alphanumeric character,
    lower-case the rest ('usd-coin' → 'Usd-Coin').

    One regex split after every non-alphanumeric character gives the words; each word's first
    character is upper-cased.
    """
    words = F.split(F.lower(_col(c)), r"(?<=[^\p{L}\p{N}])")
    titled = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))


def upper_key(c) -> Column:
    """Trimmed, upper-cased label; blank → NULL."""
    return F.upper(blank_as_null(c))


def snake_label(c) -> Column:
    """Lower-case text with each space as '_'."""
    return F.regexp_replace(F.lower(_col(c)), " ", "_")
