"""Small test corpora. All texts are synthetic."""

import math
import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "address",
    "size",
    "row",
    "rest",
    "node",
    "key",
    "kept",
    "copies",
    "spans",
    "digest",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "It's   they'll\n\n  WE'VE 12345 ...!  ",
    "naïve café Ünï 中文字符 🙂🙂 é a b c\x85d\x1ce",
    "<s> <|endoftext|> </s> <unk> <0x0A> ▁a ▁▁ b▁",
    "nul\x00byte \x00",
]

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    *([invalid] + [1.0] * 15 for invalid in (None, math.nan, math.inf, -math.inf)),
]


def is_valid_vector(vector: list | None) -> bool:
    return (
        bool(vector)
        and all(value is not None and math.isfinite(value) for value in vector)
        and any(vector)
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def generate_language_text(language: int, seed: int, n_words: int = 30) -> str:
    """Generate text in a synthetic language, using a syllable set seeded by `language`."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdfgklmnprstvz") + language_rng.choice("aeiouäé")
        for _ in range(12)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build (doc_id, text) rows with edge-case and long texts, a duplicate row, an id with two texts, and a null id."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 30_000),
                "ab" * 3000 + " " + "z" * 5001,
                " " * 700 + "end",
            ]
        )
    )
    return [
        *rows,
        (50, generate_text(2, 60)),
        (50, generate_text(2, 60)),
        (51, generate_text(3, 60)),
        (51, generate_text(4, 60)),
        (None, generate_text(5, 60)),
    ]


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")
