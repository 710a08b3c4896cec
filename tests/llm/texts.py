"""Texts made up for the tests."""

import random


def prose(seed: int, words: int) -> list[str]:
    """Random words, different for each seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(words)]
