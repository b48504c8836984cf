"""Words of a text in UTF-8, split without decoding it."""

from __future__ import annotations

# ASCII capitals to small letters; ASCII other than letters and digits to spaces. Every byte
# of a character beyond ASCII is above 127 and stays.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def folded_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_FOLD).split()
