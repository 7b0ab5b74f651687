"""Text clean-up: login keys, labels, missing-value tokens and encoding repair."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (tab, U+00A0, the U+2000 block, ...).
# Raw exports pad logins and labels with any of them, so stripping uses the full set.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())

# Cell texts that spreadsheet exports write instead of leaving a cell empty.
MISSING_TOKENS = ("", "N/A", "#N/A", "NA", "n/a", "null", "NULL", "NaN", "nan", "None")

# Texts made only of U+0000..U+00FF can be Latin-1 readings of UTF-8 bytes.
_LATIN1_ONLY = r"^[\x{00}-\x{FF}]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; case and inner spaces stay."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def norm_key(c: Column | str) -> Column:
    """Login / name key: lower-cased and stripped of Unicode white space.

    Accents and inner spaces are kept and null stays null (it never becomes the
    text 'nan', so a blank agent cannot match a blank roster entry).
    """
    return strip_text(F.lower(_col(c).cast("string")))


def first_token(c: Column | str) -> Column:
    """The normalized key cut at its first ASCII space ('adt_x Ana R' -> 'adt_x')."""
    return F.substring_index(norm_key(c), " ", 1)


def is_present(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when a cell holds a value: neither null nor one of the missing-value tokens."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*tokens)


def repair_mojibake(c: Column | str, strict: bool = False) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1 ('TÃ©lÃ©phone' -> 'Téléphone').

    A text is repaired when every character is at most U+00FF and its Latin-1
    bytes form valid UTF-8; anything else (correct accents, '€', ASCII) is
    returned unchanged.  With ``strict=True`` a non-null text that cannot be
    repaired raises an error instead; ASCII text is its own repair.
    """
    c = _col(c)
    latin1 = c.rlike(_LATIN1_ONLY)
    reread = F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string"))
    repaired = F.when(latin1, reread)
    if strict:
        return F.when(c.isNull(), F.lit(None).cast("string")).when(
            repaired.isNull(), F.raise_error(F.concat(F.lit("cannot repair text: "), c))
        ).otherwise(repaired)
    return F.coalesce(repaired, c)
