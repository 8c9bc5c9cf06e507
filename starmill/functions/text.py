"""Text normalization for matching inconsistently formatted codes and names."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

# The Angstrom sign is the highest Unicode code point that decomposes into an ASCII letter.
_MAX_ACCENTED_CODE_POINT = 0x212B


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map each uppercase or accented Latin letter to its lowercase ASCII base letter."""
    base_letters = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0].lower()
        for code_point in range(_MAX_ACCENTED_CODE_POINT + 1)
    }
    return {
        letter: base
        for letter, base in base_letters.items()
        if base in string.ascii_lowercase and base != letter
    }


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase Latin letters and strip their accents."""
    folding_map = _build_ascii_folding_map()
    return translate(text, "".join(folding_map), "".join(folding_map.values()))


def normalize_name(name: Column) -> Column:
    """Fold case and accents, then keep only the letters a-z and digits."""
    return regexp_replace(fold_case_and_accents(name), "[^a-z0-9]+", "")


def normalize_code(code: Column) -> Column:
    """Remove spaces and hyphens from a code and uppercase its ASCII letters."""
    return translate(code, string.ascii_lowercase + " -", string.ascii_uppercase)
