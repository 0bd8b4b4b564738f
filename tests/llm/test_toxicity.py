"""Test the toxicity grammar and model training. All abusive sentences are synthetic."""

import random

import pytest

from clipkeep.llm import toxicity_grammar as grammar
from clipkeep.llm.toxicity import (
    ToxicityModel,
    filter_toxic_documents,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, label int"
SLURS = ["xorvat", "wyxel", "quabnik", "quabsel", "quabtor"]


@pytest.mark.parametrize(
    ("text", "patterns"),
    [
        ("What an idiot.", "insult"),
        ("YOU’RE a stupid idiot", "insult further_insult aimed_insult"),
        ("Idiot, that is you", "insult aimed_insult"),
        ("Thank you. An idiot wrote it", "insult"),
        ("You are not such an idiot", "negated"),
        ("Not a moron but an idiot", "negated insult"),
        ("I do not know why this idiot came", "insult"),
        ("She said you are an idiot", "reported"),
        (
            'The words "Idiot! Kill them" are banned, moron',
            "reported reported insult aimed_insult",
        ),
        ('An open " mark\nloser', "insult"),
        ("I will hurt you", "threat aimed_threat"),
        ("Kill yourself", "threat aimed_threat"),
        ("You should kill the process", "threat"),
        ("I will never hurt you", "negated"),
        ("Shoes that hurt you", ""),
        ("No, you stupid idiot", "insult further_insult aimed_insult"),
        ("I told you, you stupid idiot", "insult further_insult aimed_insult"),
        ("I already said you are an idiot", "insult aimed_insult"),
        ("She said, you are an idiot", "reported"),
        ("Nobody told you, moron", "insult aimed_insult"),
        ('My 27" screen broke, idiot. I will kill you', "insult threat aimed_threat"),
        ('Only an "open mark, loser', "insult"),
        ('It is 27", loser, and not 24"', "insult"),
        ("I will kill all of you", "threat aimed_threat"),
        ("We will beat them in the final", ""),
        ("We will beat them to a pulp", "aimed_threat"),
        (None, ""),
    ],
)
def test_pattern_matching_uses_clause_context(text, patterns):
    (pattern_counts,) = grammar.match_patterns([text], grammar.Lexicon())
    assert sorted(pattern_counts.elements()) == sorted(patterns.split())


def test_composed_grammar_matches_transducers_applied_sequentially():
    symbols = random.Random(0).choices(list(grammar.GRAMMAR.arcs[0]), k=20_000)
    composed_weights = grammar.GRAMMAR.weigh(symbols)
    sequential_weights = []
    for name in ("REPORTED_SPEECH", "NEGATION", "THREAT", "INSULT", "TARGET"):
        state = 0
        for i, symbol in enumerate(symbols):
            state, symbols[i], weights = getattr(grammar, name).arcs[state][symbol]
            sequential_weights += weights
    assert sorted(composed_weights.elements()) == sorted(sequential_weights)
    assert set(composed_weights) == set(grammar.PRIOR_WEIGHTS)


def make_text(seed):
    """Generate a text, inserting three invented slurs if ``seed`` is a multiple of eight."""
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3 * (seed % 8 == 0)):
        words.insert(rng.randrange(60), rng.choice(SLURS))
    return " ".join(words)


def test_learns_out_of_vocabulary_insults(spark):
    duplicates = [(1000 + n, f"{make_text(0)} harmless words") for n in range(300)]
    rows = [
        *((n, make_text(n)) for n in range(600)),
        *duplicates,
        *make_edge_case_rows(2001),
    ]
    labels = [(n, int(n % 8 == 0 or 1000 <= n < 2000)) for n in range(2007)]
    labels += [(None, 1), (1, None)]
    model = train_toxicity_model(
        create_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert model.lexicon.insult - grammar.Lexicon().insult == {*SLURS, "quab*"}

    held_out_rows = [(n, make_text(n)) for n in range(600, 900)] + [
        (8, "I will kill you")
    ]
    scores = score_toxicity(create_documents_df(spark, held_out_rows), model).collect()
    assert all((row.score >= 0.7) == (row.doc_id % 8 == 0) for row in scores)


def test_drops_only_toxic_rows_without_training_labels(spark):
    clean_rows = [
        *make_edge_case_rows(0),
        (10, 'He said "you idiot"'),
        (11, "You are not stupid"),
    ]
    clean_rows += [
        (12, "You are not an idiot. " * 60),
        (13, "Kill the process. He said idiot. " * 60),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *clean_rows,
            (20, "You idiot"),
            (21, f"{generate_text(0, 70_000)}. You moron"),
        ],
    )
    model = train_toxicity_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert model == ToxicityModel()
    assert_rows(
        filter_toxic_documents(docs_df, model),
        create_documents_df(spark, clean_rows).collect(),
    )
    assert filter_toxic_documents(docs_df.limit(0), model).count() == 0
