"""Synthetic text data for tests."""

import random
import string

CLASHING_COLUMNS = tuple(
    "block bucket content count digest id items key lane matches n_words position rank region row score start "
    "term words".split()
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate seeded random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_edits),
        random_words(seed + 10**6, num_edits),
    ):
        words[index] = word
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-9001, None),
    (-9002, ""),
    (-9003, " \t\n\r\x0b\x0c "),
    (-9004, "ÄÖ İ ß no break \x00 \x1c 😀 é"),
    (-9005, "A repeated row"),
    (-9005, "A repeated row"),
    (-9006, "One id with two texts"),
    (-9006, "Two texts with one id"),
    (-9006, None),
    (None, "A row without an id"),
    (2**62, random_text(9000, 30_000)),
    (-(2**62), "x" * 20_000),
]


def get_texts_by_id(rows) -> dict[int, str]:
    """Map each non-null document ID to its text, keeping the lexicographically greatest text for duplicate IDs."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )
