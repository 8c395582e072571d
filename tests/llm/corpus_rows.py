"""Invented words for the corpus tests."""

WORDS = [f"{a}{b}" for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("lor", "min", "net", "pas", "rit", "sum")]


def prose(start, length):
    """A text of ``length`` invented words that differs with ``start``."""
    return " ".join(WORDS[(start * 7 + i * i * (start + 3) + i) % len(WORDS)] for i in range(length))


def texts_with_phone_numbers():
    """Texts with a made-up phone number each, of which two in three lack their plus, and a date."""
    texts = []
    for i in range(900):
        phone = f"{1 + i % 9} ({i * 37 % 1000:03}) 555-{i * 7919 % 10000:04}"
        texts.append(f"{prose(i, 5)} {'' if i % 3 else '+'}{phone} {prose(i, 3)} {1950 + i % 70}-0{1 + i % 9}-{10 + i % 18} ends")
    return texts
