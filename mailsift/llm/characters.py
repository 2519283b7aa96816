"""Characters that pass for others."""

# Letters of other scripts that look like Latin ones.
LOOKALIKE_LETTERS = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "о": "o",
    "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "ѵ": "v", "ԝ": "w", "х": "x", "у": "y", "α": "a", "β": "b", "ε": "e", "ι": "i",
    "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ℓ": "l",
}
LOOKALIKE_LETTERS |= {c.upper(): latin.upper() for c, latin in LOOKALIKE_LETTERS.items() if c.upper() != c and not c.upper().isascii()}

# Soft hyphen, zero-width space, joiners and the like.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
