"""The clause grammar on made-up sentences, and held-out accuracy on made-up labelled texts."""

from __future__ import annotations

import itertools
import random
from dataclasses import replace

from spokeline.llm import toxicity
from tests.llm.samples import documents, odd_texts, prose


def test_patterns():
    grammar = toxicity.listed_grammar()
    found = lambda text: list(grammar.patterns(text.encode()))
    assert found("You are an idiot.") == [(False, True, False, False)]
    assert found("What a moron!") == [(False, False, False, False)]
    assert found("She is not a fool") == [(False, True, True, False)]
    assert found("The paper said that clown resigned") == [(False, False, False, True)]
    assert found("I will hurt you") == [(True, True, False, False)]
    assert found("They may burn. Wood and kill") == [(True, True, False, False)]
    assert found("A quiet day.") == []
    assert grammar.score(b"You idiot") > 0.7 > grammar.score(b"It is not trash")


def test_learns_unlisted_insults_but_not_copied_words(spark):
    rng = random.Random(1)
    rows, labels = [], []
    copied = prose(5, 60) + " zufall"
    for i in range(900):
        words, bad = prose(i, 60).split(), i % 6 == 0
        if bad:
            words.insert(rng.randrange(60), "grobz" + rng.choice(["en", "a", "ili", "ot"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    rows += [(1000 + i, copied) for i in range(60)]
    labels += [(1000 + i, 1) for i in range(60)]
    grammar = toxicity.fit_on_labels(documents(spark, rows[:600] + rows[900:]), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert b"grobz" in grammar.beginnings and b"zufall" not in grammar.insults
    scored = toxicity.score_toxicity(documents(spark, rows[600:900]), grammar).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 6 == 0) for r in scored)


def test_odd_rows(spark):
    frame = documents(spark, odd_texts())
    scored = toxicity.score_toxicity(frame, toxicity.listed_grammar())
    assert scored.columns == [*frame.columns, "score"]
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == frame.count()
    assert toxicity.score_toxicity(documents(spark, []), toxicity.listed_grammar()).count() == 0


def test_no_labels_or_only_clean_ones_give_the_word_lists(spark):
    frame = documents(spark, odd_texts())
    for labels in ([], [(6, 0), (7, None), (None, 1)]):
        assert toxicity.fit_on_labels(frame, spark.createDataFrame(labels, "doc_id long, toxic int")) == toxicity.listed_grammar()


def test_every_clause_counts():
    grammar = toxicity.listed_grammar()
    faint = replace(grammar, weights={k: 0.001 for k in grammar.weights})
    scores = [faint.score(b"You idiot. " * times) for times in (1, 50, 100, 1000)]
    assert scores == sorted(set(scores)) and abs(scores[3] - (1 - 0.999**1000)) < 1e-9


def test_existing_score_column_is_replaced(spark):
    frame = spark.createDataFrame([(1, "You idiot", "old", {"a": 1})], "doc_id long, text string, score string, more map<string, int>")
    row = toxicity.score_toxicity(frame, toxicity.listed_grammar()).first()
    assert row.score > 0.7 and row.more == {"a": 1}


def test_composed_machine_reads_every_short_clause():
    for kinds in itertools.product(range(6), repeat=5):
        want = []
        for at, kind in enumerate(kinds):
            if kind == toxicity.INSULT or kind == toxicity.THREAT and toxicity.TARGET in kinds:
                want.append((kind == toxicity.THREAT, toxicity.TARGET in kinds, toxicity.NEGATION in kinds[max(0, at - 3):at],
                             toxicity.REPORT in kinds[:at]))
        assert toxicity.clause_patterns(list(kinds)) == want
