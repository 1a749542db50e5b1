"""Synthetic text generators and brute-force reference helpers for tests."""

import random
from itertools import combinations

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka to mi ra su ne ho yu ki wa no se".split(),
    "bb": "sch ein ung ber lich pf tz au ver gen ö ü".split(),
    "cc": "при ве до ны ст ов ка ли же мы ро ть".split(),
}


def generate_words(seed: int, count: int, lang: str = "aa") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def make_unique_words(tag: object, count: int) -> list[str]:
    """Return ``count`` words that are unique to ``tag``."""
    return [f"w{tag}x{i}" for i in range(count)]


def brute_force_groups(items: dict, is_match) -> dict[int, tuple[int, int]]:
    """Compare all pairs and map each id to its degree and its connected component's minimum id."""
    components = {key: {key} for key in items}
    degrees = dict.fromkeys(items, 0)
    for left, right in combinations(items, 2):
        if is_match(items[left], items[right]):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return {key: (degrees[key], min(components[key])) for key in items}


def spy_on_row_counts(monkeypatch, module, func_name):
    """Patch a function and return a list that records the row count of each result."""
    counts = []
    original_func = getattr(module, func_name)

    def wrapper(*args):
        df = original_func(*args)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, func_name, wrapper)
    return counts
