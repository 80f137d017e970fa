"""Invented prose for tests of the text operators."""

from __future__ import annotations

import random


def prose(seed: int, words: int = 120) -> str:
    """Invented sentences, the same for the same seed."""
    choose = random.Random(seed)
    stems = ["riva", "tolen", "mar", "sud", "kelan", "oro", "pim", "veta", "lun", "gor", "sati", "bex"]
    return " ".join("".join(choose.choices(stems, k=choose.randint(1, 3))) + choose.choice(["", "", "", ",", "."]) for _ in range(words))
