"""Case conversion and place name normalization."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lower, regexp_replace, translate, trim, upper

from assaylake.functions.columns import ColumnOrName

CASE_FUNCTIONS = {"lower": lower, "upper": upper, "title": initcap}

# Combining grave, acute, circumflex, tilde, diaeresis and cedilla.
_COMBINING_ACCENTS = "\u0300\u0301\u0302\u0303\u0308\u0327"

# Unicode blocks containing precomposed Latin letters.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def normalize_name(name: ColumnOrName) -> Column:
    """Build a match key by lowercasing, stripping accents from Latin letters, and trimming and collapsing spaces."""
    unaccent_map = _build_unaccent_map()
    translated = translate(
        lower(name), "".join(unaccent_map), "".join(unaccent_map.values())
    )
    unaccented = regexp_replace(
        translated, rf"(?<=\p{{IsLatin}})[{_COMBINING_ACCENTS}]+", ""
    )
    return trim(regexp_replace(unaccented, " +", " "))


def _build_unaccent_map() -> dict[str, str]:
    """Map each precomposed lowercase Latin letter with a supported accent to the same letter without that accent."""
    unaccent_map = {}
    for letter in (chr(code_point) for block in _LATIN_BLOCKS for code_point in block):
        decomposed = unicodedata.normalize("NFD", letter)
        unaccented = unicodedata.normalize(
            "NFC",
            "".join(char for char in decomposed if char not in _COMBINING_ACCENTS),
        )
        if letter.islower() and unaccented != letter and len(unaccented) == 1:
            unaccent_map[letter] = unaccented
    return unaccent_map
