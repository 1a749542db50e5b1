"""Tests for deobfuscation and toxicity scoring. All texts are synthetic."""

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tablecast.llm.toxicity import ToxicityModel, deobfuscate
from tablecast.llm.toxicity.characters import CharacterModel, ngrams_at
from tablecast.llm.toxicity.cues import Cues
from tablecast.llm.toxicity.deobfuscation import candidate_readings, restore
from tests.helpers import make_df
from tests.llm.corpus import generate_words

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d L0SER!!": "stupid loser",
    "i d i o t": "idiot",
    "m.o.r.o.n, l-o-s-e-r": "moron loser",
    "stuuuuupid idioot": "stupid idiot",
    "w 0 r t h l 3 s s": "worthless",
    "stu pid": "stupid",
    "\N{CYRILLIC SMALL LETTER DZE}tupid idi\N{GREEK SMALL LETTER OMICRON}t": "stupid idiot",
    "st*pid id\N{ZERO WIDTH SPACE}iot ｍｏｒｏｎ": "stupid idiot moron",
    "worthless 2024 kato-mira": "worthless kato mira",
}


def document(seed, insults=()):
    words = generate_words(seed, 30 + seed % 150)
    rng = random.Random(seed)
    for insult in insults:
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def evaluate_column(spark, column, texts):
    df = make_df(spark, "text string", *zip(texts)).coalesce(1)
    return [row[0] for row in df.select(column).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    docs = [(n, document(n, rng.choices(INSULTS, k=3 * toxic))) for n, toxic in labels]
    near_duplicates = [
        (n, f"{docs[0][1]} harmless {n}{'x' * (n % 20)}") for n in range(300, 340)
    ]
    edge_case_docs = [(400, None), (401, ""), (None, "idiot"), docs[1]]
    labels += [(n, 1) for n, _ in near_duplicates]
    labels += [(400, 1), (401, 0), (2, None), (None, 1), (999, 1)]
    docs = make_df(spark, DOCS, *docs, *near_duplicates, *edge_case_docs)
    docs = docs.selectExpr("*", "1 AS toxic", "2 AS id")
    return ToxicityModel.fit(docs, make_df(spark, LABELS, *labels))


def test_restores_obfuscated_insults(spark, model):
    restored = evaluate_column(
        spark, deobfuscate("text", model.characters), OBFUSCATED_INSULTS
    )
    assert restored == list(OBFUSCATED_INSULTS.values())


def test_decoding_matches_exhaustive_search(model):
    def score_path(path):
        decoded = " ".join(
            "".join(chr(code_point) for code_point, _ in path if code_point).split()
        )
        code_points = np.array([*map(ord, decoded), ord(" ")])
        ngram_cost = model.characters.costs(
            ngrams_at(code_points, np.arange(len(code_points)))
        ).sum()
        return sum(cost for _, cost in path) + ngram_cost, decoded

    for text in [
        "1dio7",
        "k4t*",
        "l.o-ser",
        "lo$$er",
        "5tupidkat0",
        "m0ronkatomira!",
        "ka-tо|",
    ]:
        lattice = [
            candidate_readings(char, char == f" {text}"[i], 0 < i < len(text) - 1, True)
            for i, char in enumerate(text)
        ]
        _, best = min(map(score_path, product(*lattice)))
        assert restore(
            pa.array([text]), model.characters, beam=math.inf
        ).to_pylist() == [best]


def test_padding_does_not_affect_deobfuscation(spark, model):
    padded = [f"{'-' * count}s.t.u.p.i.d {'-' * count}m0r0n" for count in range(1, 140)]
    assert set(
        evaluate_column(spark, deobfuscate("text", model.characters), padded)
    ) == {"stupid moron"}


def test_detects_repeated_and_unspaced_insults(spark, model):
    unspaced = document(13, INSULTS).replace(" ", "")
    assert (
        min(evaluate_column(spark, model.score("text"), ["idiot " * 50, unspaced]))
        > 0.5
    )


def test_conflicting_labels_resolve_to_toxic(spark):
    docs = [(n, document(n, ["idiot"] * 3 * (n < 10))) for n in range(40)]
    labels = make_df(
        spark, LABELS, *[(n, 0) for n in range(40)], *[(n, 1) for n in range(10)]
    )
    assert (
        "idiot" in ToxicityModel.fit(make_df(spark, DOCS, *docs), labels).cues.weights
    )


def test_deobfuscate_preserves_plain_text(spark, model):
    texts = [document(seed) for seed in range(500, 520)]
    restored = evaluate_column(
        spark, deobfuscate("text", model.characters), [*texts, None, "", " ?! 42"]
    )
    assert restored == [*texts, "", "", ""]


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    obfuscated = [
        document(600 + n, [insult] * 3) for n, insult in enumerate(OBFUSCATED_INSULTS)
    ]
    assert min(evaluate_column(spark, model.score("text"), obfuscated)) > 0.5
    clean = [*map(document, range(700, 750)), None, "", "\n", "!" * 500, "a1" * 20_000]
    assert 0 <= max(evaluate_column(spark, model.score("text"), clean)) < 0.5


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    long_text = " ".join(generate_words(11, 800_000))
    clean_score, toxic_score = evaluate_column(
        spark, model.score("text"), [long_text, f"{long_text} {document(12, INSULTS)}"]
    )
    assert clean_score < 0.5 < toxic_score <= 1


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no labels", "one class"])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    model = ToxicityModel.fit(
        make_df(spark, DOCS, (1, "idiot")), make_df(spark, LABELS, *labels)
    )
    assert (
        max(evaluate_column(spark, model.score("text"), ["idiot", "1d10t", None])) < 0.5
    )


def test_fit_uses_every_label_in_large_table(spark):
    # Each synthetic insult appears in only two documents, and both are needed to make it a cue.
    insults = [
        f"z{first}{second}q{first}{second}" for first, second in product("bcdf", "ghkw")
    ]
    toxic = [
        f"{' '.join(generate_words(n, 8))} {insult}"
        for n, insult in enumerate(insults * 2)
    ]
    texts = [*toxic, *(" ".join(generate_words(n, 8)) for n in range(100, 30_000))]
    labels = [(n, int(n < len(toxic))) for n in range(len(texts))]
    model = ToxicityModel.fit(
        make_df(spark, DOCS, *enumerate(texts)), make_df(spark, LABELS, *labels)
    )
    assert set(insults) <= set(model.cues.weights)
    assert min(evaluate_column(spark, model.score("text"), toxic)) > 0.5


def test_multi_pass_cue_selection_matches_in_memory(spark):
    rng = random.Random(3)
    insults = [rng.choices(INSULTS[:3], k=3 * (n < 30)) for n in range(150)]
    rows = [
        (document(n, doc_insults), bool(doc_insults))
        for n, doc_insults in enumerate(insults)
    ]
    docs = make_df(spark, "text string, toxic boolean", *rows)
    in_memory = Cues.fit(docs, 30, 120)
    multi_pass = Cues.fit(docs, 30, 120, max_local_rows=0)
    assert len(in_memory.weights) >= 3
    assert list(multi_pass.weights.items()) == list(in_memory.weights.items())


def test_character_model_with_backoff_preserves_unigram_counts(spark):
    docs = make_df(spark, "text string", *[(document(n, INSULTS),) for n in range(20)])
    full = CharacterModel.fit(docs)
    pruned = CharacterModel.fit(docs, max_grams=100)
    assert len(pruned.counts[-1][0].keys) <= 100 < len(full.counts[-1][0].keys)
    code_points = np.arange(128)
    assert (
        pruned.counts[0][0][code_points].tolist()
        == full.counts[0][0][code_points].tolist()
    )
