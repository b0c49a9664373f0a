"""Texts that the tests make up."""

import random


def made_up_texts(seed=3, n=300):
    """Texts made up for the tests: shared lines, odd blanks, accents, nulls and very long ones."""
    rng = random.Random(seed)
    shared = ["  A line that MANY documents share\t", "a line that many documents share", "short",
              "exactly twenty chars", "Ünïcode line shared by several texts", "\x0b twice only, but long enough "]
    words = ["a", "be", "see", "Éé", "##", "x|y", "😀", "word", "tail end"]
    texts = [None, "", "\n", " \n\t\n", "one"]
    for _ in range(n):
        lines = [rng.choice(shared) if rng.random() < .3 else
                 " ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(rng.randint(1, 8))]
        texts.append(rng.choice(["\n", "\n", "\r\n"]).join(lines))
    texts.append("\n".join(["another long line that repeats"] * 5000))
    texts += texts[:20]
    return texts
