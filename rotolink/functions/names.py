"""Player-name handling for name linkage.

Feed names are written ``First Last`` and often carry non-ASCII letters as
literal backslash escapes of their UTF-8 bytes (``Jos\\xc3\\xa9``).  Directory
names are written ``Last, First``.  Names are split by position, exactly as
linkage expects, so multi-word surnames are not reassembled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotolink.functions.folding import fold_accents, fold_key

# A text is cut into pieces: a run of \xNN escapes, a lone backslash, or a
# stretch without backslashes.  Concatenating the pieces gives the text back.
_PIECES = r"(?:\\x[0-9A-Fa-f]{2})+|\\|[^\\]+"
_RUN = r"^(?:\\x[0-9A-Fa-f]{2})+$"

# Well-formed UTF-8 byte sequences (RFC 3629), over lower-case hex digit pairs.
_UTF8_HEX = (
    "^(?:"
    "[0-7][0-9a-f]"
    "|(?:c[2-9a-f]|d[0-9a-f])[89ab][0-9a-f]"
    "|e0[ab][0-9a-f][89ab][0-9a-f]"
    "|(?:e[1-9a-c]|e[ef])[89ab][0-9a-f][89ab][0-9a-f]"
    "|ed[89][0-9a-f][89ab][0-9a-f]"
    "|f0[9ab][0-9a-f][89ab][0-9a-f][89ab][0-9a-f]"
    "|f[1-3][89ab][0-9a-f][89ab][0-9a-f][89ab][0-9a-f]"
    "|f4[89][0-9a-f][89ab][0-9a-f][89ab][0-9a-f]"
    ")+$"
)


def _decode_piece(piece: Column) -> Column:
    hexes = F.lower(F.replace(piece, F.lit("\\x"), F.lit("")))
    is_valid_run = piece.rlike(_RUN) & hexes.rlike(_UTF8_HEX)
    decoded = F.url_decode(F.replace(piece, F.lit("\\x"), F.lit("%")))
    return F.when(is_valid_run, decoded).otherwise(piece)


def decode_byte_escapes(col: Column) -> Column:
    """Read each run of literal ``\\xNN`` escapes as UTF-8 bytes.

    A run that is not well-formed UTF-8 stays as written.
    """
    pieces = F.regexp_extract_all(col, F.lit(_PIECES), 0)
    return F.array_join(F.transform(pieces, _decode_piece), "")


def clean_name_token(col: Column) -> Column:
    """Decode byte escapes, drop the backslash of ``\\'`` and fold accents; case is kept."""
    unescaped = F.replace(decode_byte_escapes(col), F.lit("\\'"), F.lit("'"))
    return fold_accents(unescaped)


def name_token(col: Column, position: int) -> Column:
    """Token ``position`` (1-based) of ``col`` split on single blanks, NULL when absent."""
    return F.try_element_at(F.split(col, " "), F.lit(position))


def stat_name_parts(stat_name: Column) -> dict[str, Column]:
    """``first_name``, ``last_name`` and the ``Last, First`` ``match_name`` of a feed name."""
    first = clean_name_token(name_token(stat_name, 1))
    last = clean_name_token(name_token(stat_name, 2))
    return {
        "first_name": first,
        "last_name": last,
        "match_name": F.concat(last, F.lit(", "), first),
    }


def roster_name_parts(roster_name: Column) -> dict[str, Column]:
    """Name parts of a directory ``Last, First`` name, with no cleaning.

    ``last_name`` is the text before the first comma (the whole name without a
    comma); ``first_name`` is the second blank-separated token.
    """
    return {
        "first_name": name_token(roster_name, 2),
        "last_name": F.substring_index(roster_name, ",", 1),
    }


def name_link_key(name: Column) -> Column:
    """Key on which a directory name and a feed ``match_name`` are compared."""
    return fold_key(name)
