"""Tests for the clause grammar and toxicity scoring. The abusive sentences are synthetic test data."""

import random
import re
import zlib
from itertools import product

import pytest
from pyspark.sql.functions import col

from casemirror.llm.grammar import (
    AIMED,
    AIMLESS,
    HEAPED,
    NEGATED,
    REPORTED,
    SYMBOLS,
    ClauseGrammar,
)
from casemirror.llm.queries import toxicity_scores
from casemirror.llm.toxicity import ToxicityModel, fit_toxicity_model
from casemirror.sources.tables import FolderTables, literal_rows
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, write_documents
from tests.support import to_multiset, read_records

# Expected grammar weight for each text, relative to a single insult.
EXPECTED_WEIGHTS = {
    "What a dolt": 1,
    "You are a DOLT!": AIMED,
    "Blockheaded dolt": 1 + HEAPED,
    "You are not a dolt.": AIMED * NEGATED,
    "No, you dolt": AIMED,
    "It is not. Dolt": 1,
    "She said you are a dolt": AIMED * REPORTED,
    "The word “dolt” is rude, dolt": REPORTED + 1,
    "He said so\nDolt": 1,
    "I will hurt you": AIMED,
    "Ich werde dich töten": AIMED,
    "I will never hurt you": AIMED * NEGATED,
    "We will kill the process": AIMLESS,
    "You kill the process": 0,
    "Doltish weather": 0,
    "Wir werden dir die Daten schicken.": 0,
    "You should beat the eggs.": 0,
    "I will help you beat the eggs": AIMLESS,
    "I told you I will kill you": AIMED,
    "She told me I will kill you": AIMED * REPORTED,
    "I do not care you dolt": AIMED,
    "I don't think you are a dolt": AIMED * NEGATED,
    "I never said that you are a dolt": AIMED * NEGATED,
    'He wrote "Go away. You dolt"': AIMED * REPORTED,
    'He wrote "Go away." You dolt': AIMED,
    'A 9" nail. You dolt\nA 5" one': AIMED,
    "I won’t hurt you": AIMED * NEGATED,
    "I'm going to hurt all of you": AIMED,
    "I hope you die": AIMED,
    "The old process should die": AIMLESS,
    "Ich werde dich morgen nicht töten": AIMED * NEGATED,
    "Je vais te tuer": AIMED,
    "Je ne te tuerai pas": AIMED * NEGATED,
    "Te voy a matar": AIMED,
    "Te dije que voy a matarte": AIMED,
    "No voy a matarte": AIMED * NEGATED,
    "No eres un dolt": AIMED * NEGATED,
}


def compute_expected_weight(clause):
    """Compute the reference weight of a clause of symbols by matching regexes against each symbol's full prefix."""

    def matches_suffix(pattern, symbols):
        return bool(re.search(rf"(?:{pattern})\Z", symbols))

    within_three = '[^SW",.w]*(w[^SW",.w]*){0,3}'
    within_one = '[^POMC",.w]*w?[^POMC",.w]*'
    verb_tagged, match_tagged, total = "", "", 0
    for index, symbol in enumerate(clause):
        prefix = clause[:index]
        weight = 0
        has_target = matches_suffix(f"[PO]{within_one}", verb_tagged)
        if symbol == "i":
            weight = (HEAPED if prefix.endswith("i") else 1) * (
                AIMED if has_target else 1
            )
        elif symbol == "V" and matches_suffix(f"S[fNO]*F{within_three}", prefix):
            symbol = "M"
            weight = AIMED if matches_suffix(f"O{within_one}", verb_tagged) else AIMLESS
        elif symbol == "D" and matches_suffix(f"W{within_three}", prefix):
            symbol = "C"
            weight = AIMED if has_target else AIMLESS
        elif (
            symbol in "PO"
            and matches_suffix("Mf*", verb_tagged)
            and not matches_suffix(f"O{within_one}Mf*", verb_tagged)
        ):
            weight = AIMED - AIMLESS
        is_negated = matches_suffix('N[^w",.P]*([BR][^w",.]*)?', match_tagged)
        is_reported = prefix.count('"') % 2 or "R" in re.sub(
            "S[SfNFPO]*R", "", match_tagged
        )
        total += (
            weight * (NEGATED if is_negated else 1) * (REPORTED if is_reported else 1)
        )
        verb_tagged = verb_tagged + symbol
        match_tagged = match_tagged + ("!" if weight else symbol)
    return total


def test_composed_automaton_matches_regex_reference_on_generated_clauses():
    rng, grammar = random.Random(0), ClauseGrammar()
    phrases = [*SYMBOLS, "w", "SF", "SFV", "VP", "OV", "WD", "Pfi", "NB"]
    clauses = [
        *map("".join, product(SYMBOLS, repeat=3)),
        *("".join(rng.choices(phrases, k=8)) for _ in range(8_000)),
    ]
    weights = [grammar.weigh(clause, [1] * len(clause), 1) for clause in clauses]
    assert [
        clause
        for clause, weight in zip(clauses, weights)
        if weight != pytest.approx(compute_expected_weight(clause))
    ] == []
    assert len(set(weights)) > 200


def test_clause_weights_account_for_target_negation_and_reported_speech(spark):
    model = ToxicityModel({"dolt ": 8.0, "block": 8.0})
    texts_df = literal_rows(
        spark, [[text] for text in EXPECTED_WEIGHTS], "text string"
    ).withColumn("m", model.matches("text"))
    actual = texts_df.select("text", "m.evidence", model.score(col("m"))).collect()
    assert {text: evidence / 8 for text, evidence, _ in actual} == pytest.approx(
        EXPECTED_WEIGHTS
    )
    assert all(
        (score >= 0.5) == (EXPECTED_WEIGHTS[text] >= 1) for text, _, score in actual
    )


def generate_labelled_corpus():
    """Generate documents and labels. Every seventh document has two insults, and the first has many near-duplicates."""
    rng, records = random.Random(1), []
    for doc_id in range(700):
        words = generate_text(doc_id, 40).split()
        for insult in (
            rng.sample(["zork", "quux", "grue", "wumpus"], 2) if doc_id % 7 == 0 else []
        ):
            words.insert(rng.randrange(40), insult)
        records.append((doc_id, " ".join(words)))
    records += [(7 * n, f"{records[0][1]} {n}") for n in range(100, 130)]
    return records, [(doc_id, int(doc_id % 7 == 0)) for doc_id, _ in records]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    records, labels = generate_labelled_corpus()
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=1_000),
        (None, "zork grue"),
        records[1],
        (2_002, f"{generate_text(0, 50_000)} zork"),
    ]
    scores_df = toxicity_scores(
        spark, write_documents(tmp_path, records + edge_cases, [*labels, (1_000, None)])
    )
    actual = scores_df.collect()
    assert [dtype for _, dtype in scores_df.dtypes[:4]] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    assert len(actual) == len(records + edge_cases) and all(
        0 <= row.score <= 1 for row in actual
    )
    toxic_ids = {doc_id for doc_id, label in labels if label} | {None, 2_002}
    assert {row.doc_id for row in actual if row.predicted} == toxic_ids

    held_out_ids = {
        doc_id for doc_id, _ in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {
        row.doc_id for row in actual if row.held_out and row.doc_id < 1_000
    }
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels
    ]
    assert to_multiset(
        toxicity_scores(
            spark, write_documents(tmp_path, records + edge_cases, flipped_labels)
        )
    ) == to_multiset(actual)


def test_benign_words_in_duplicated_toxic_text_do_not_inflate_lexicon(spark, tmp_path):
    tables = FolderTables(spark, write_documents(tmp_path, *generate_labelled_corpus()))
    insults = fit_toxicity_model(tables["documents"], tables["labels"]).insults
    assert {"zork ", "quux ", "grue ", "wumpus "} <= insults.keys() and len(
        insults
    ) <= 8


def test_stem_generalizes_to_unseen_forms_despite_chance_matches_in_long_clean_texts(
    spark, tmp_path
):
    records = [(n, generate_text(n, 40)) for n in range(300)]
    records += [
        (n, f"{generate_text(n, 40)} zork{n}a zork{n}b zork{n}c")
        for n in range(300, 9_000, 300)
    ]
    records += [(n, f"{generate_text(n, 4_000)} zork{n}") for n in range(9_000, 9_060)]
    labels = [(n, int(300 <= n < 9_000)) for n, _ in records]
    unseen = [
        (-1, f"{generate_text(-1, 40)} zorkish zorked zorkling"),
        (-2, f"{generate_text(-2, 4_000)} zorkish"),
    ]
    actual = (
        toxicity_scores(spark, write_documents(tmp_path, records + unseen, labels))
        .filter("doc_id < 0")
        .collect()
    )
    assert {row.doc_id: row.predicted for row in actual} == {-1: 1, -2: 0}


def test_learns_rare_insult_among_many_stronger_stems_and_breaks_ties_by_order(
    spark, tmp_path
):
    duplicated_text = " ".join(f"{n:05d}q" for n in range(30_000))
    records = [
        *((n, generate_text(n, 40)) for n in range(200)),
        *((n, f"{duplicated_text} {n}") for n in range(200, 206)),
    ]
    records += [(n, f"{generate_text(n, 40)} zork") for n in range(206, 209)]
    labels = [*((n, int(n >= 200)) for n, _ in records), (0, 1)]
    tables = FolderTables(spark, write_documents(tmp_path, records, labels))
    insults = fit_toxicity_model(tables["documents"], tables["labels"]).insults
    assert "zork " in insults and [stem for stem in insults if stem.endswith("q ")] == [
        "00000q ",
        "00001q ",
        "00002q ",
    ]


def test_held_out_accuracy_on_the_sample_table(spark, sample_dir):
    labels = {
        label["doc_id"]: label["toxic"] for label in read_records(sample_dir, "labels")
    }
    scored = [
        row
        for row in toxicity_scores(spark, sample_dir).filter("held_out").collect()
        if row.doc_id in labels
    ]
    assert sum(row.predicted == labels[row.doc_id] for row in scored) >= 0.95 * len(
        scored
    )


@pytest.mark.parametrize("records", [[], [(1, "I will hurt you"), (2, "zork")]])
def test_flags_only_threats_without_labels(spark, tmp_path, records):
    actual = toxicity_scores(spark, write_documents(tmp_path, records)).collect()
    assert {row.doc_id: row.predicted for row in actual} == {
        doc_id: doc_id == 1 for doc_id, _ in records
    }
