"""Column-name hygiene: snake_case names and length-limited export names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Letters that do not decompose into an ASCII base letter, with their plain spelling.
_SPECIAL_LETTERS = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
                    "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "þ": "th", "Þ": "TH", "ð": "d", "Ð": "D"}


def _plain(ch: str) -> str:
    """A letter in ASCII: its base letter, or for other scripts the name that Unicode gives it."""
    if ch.isascii() or not ch.isalpha():
        return ch if ch.isascii() else "" if unicodedata.combining(ch) else "_"
    words = unicodedata.name(ch, "").split()
    return words[words.index("LETTER") + 1].lower() if "LETTER" in words[:-1] else f"u{ord(ch):x}"


def snake_case(name: str | None) -> str | None:
    """Lower case, ASCII, runs of anything but letters and digits to one underscore, no edge underscores,
    a leading digit prefixed with ``x`` and an empty result named ``x``."""
    if name is None:
        return None
    text = "".join(_SPECIAL_LETTERS.get(ch, ch) for ch in name)
    text = unicodedata.normalize("NFKD", text)
    text = "".join(_plain(ch) for ch in text).lower()
    text = re.sub(r"[^a-z0-9]+", "_", text).strip("_")
    if not text:
        return "x"
    if text[0].isdigit():
        text = "x" + text
    return text


def unique_names(names: list[str]) -> list[str]:
    """Number repeated names ``_2``, ``_3`` in position order, again and again until none repeats: ``a, a, a_2``
    becomes ``a, a_2, a_2_2``."""
    while len(set(names)) < len(names):
        seen: dict[str, int] = {}
        out = []
        for n in names:
            seen[n] = seen.get(n, 0) + 1
            out.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
        names = out
    return names


@F.pandas_udf(T.ArrayType(T.StringType()))
def clean_header(headers: pd.Series) -> pd.Series:
    """The unique snake_case names of each header row."""
    return headers.map(lambda names: unique_names([snake_case(name or "") for name in names]))


def shorten_names(names: list[str], limit: int = 32) -> list[str]:
    """Unique names of at most ``limit`` characters using letters, digits and underscores.

    A short-enough name is kept.  A long one drops lower-case vowels after its first letter
    from the end backwards, then is cut; clashes (compared case-insensitively) are numbered.
    """
    cleaned = [re.sub(r"[^A-Za-z0-9_]", "_", name) or "x" for name in names]
    # Names that already fit are kept as they are; long ones must avoid them.
    taken: set[str] = {c.lower() for c in cleaned if len(c) <= limit}
    out = []
    for base in cleaned:
        if len(base) <= limit:
            out.append(base)
            continue
        if len(base) > limit:
            chars = list(base)
            i = len(chars) - 1
            while len(chars) > limit and i > 0:
                if chars[i] in "aeiou" and chars[i - 1] != "_":
                    del chars[i]
                i -= 1
            base = "".join(chars)[:limit]
        candidate, n = base, 1
        while candidate.lower() in taken:
            n += 1
            suffix = f"_{n}"
            candidate = base[: limit - len(suffix)] + suffix
        taken.add(candidate.lower())
        out.append(candidate)
    return out
