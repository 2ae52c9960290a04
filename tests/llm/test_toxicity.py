"""Test deobfuscation and toxicity scoring. All insults and obfuscations are synthetic test data."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from readloom.llm import arrays, deobfuscation, jobs
from readloom.llm.arrays import to_code_points, transform_texts, from_code_points
from readloom.llm.deobfuscation import (
    NO_ARC,
    DRAWING_ARC,
    NO_SYMBOL,
    SAFE_SPLIT_PATTERN,
    SKIPPING_ARC,
    NUM_STATES,
    NUM_SYMBOLS,
    CharacterModel,
    build_lattice,
    fit_character_model,
)
from readloom.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, collect_sorted_rows

INSULTS = ["idiot", "loser", "stupid", "trash"]


def generate_labelled_rows():
    rng = random.Random(1)
    insults = [
        " ".join(rng.sample(INSULTS, 2)) if n % 5 == 0 else "" for n in range(300)
    ]
    texts = [
        f"{generate_text(n, 30)} {insult} {generate_text(-n, 9)}."
        for n, insult in enumerate(insults)
    ]
    return [(n, text, int(n % 5 == 0)) for n, text in enumerate(texts)]


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id BIGINT, toxic INT", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_documents_df(
        spark,
        [row[:2] for row in generate_labelled_rows()]
        + make_edge_case_rows()[:5]
        + make_edge_case_rows()[6:],
    )
    labels = [row[::2] for row in generate_labelled_rows()] + [
        (0, 0),
        (901, 0),
        (902, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        docs_df, create_labels_df(spark, labels), fit_character_model(docs_df)
    )


def restore_texts(model, *texts):
    return from_code_points(
        *model.characters.restore_codes(*to_code_points(pa.array(texts)))
    ).to_pylist()


@pytest.mark.parametrize(
    ("disguised", "meant"),
    [
        ("an 1d10t", "an idiot"),
        ("1d107 57up1d", "idiot stupid"),
        ("idi07, 7r4$h", "idiot, trash"),
        ("$tup!d, l0s3r!", "stupid, loser!"),
        ("ther i d i o t on", "ther idiot on"),
        ("t.r.a.s.h.", "trash."),
        ("l. o. s. e. r. on", "loser. on"),
        ("t - r  a - s  h", "trash"),
        ("s-t-u_p*i/d", "stupid"),
        ("looooserrrr", "loser"),
        ("7 r 4 5 h", "trash"),
        ("1d.11110000t", "idiot"),
        ("i|)i()t", "idiot"),
        ("t|2/-\\s|-|", "trash"),
        ("5t|_|pid", "stupid"),
        ("ｌ０ｓｅｒ ⓘⓓⓘⓞⓣ 𝐭 𝐫 𝐚 𝐬 𝐡", "loser idiot trash"),
        ("id\u200biоt", "idiot"),
    ],
)
def test_restores_obfuscated_text(model, disguised, meant):
    assert restore_texts(model, "", disguised, "ther") == ["", meant, "ther"]


def test_preserves_plain_text_numbers_and_punctuation(model):
    texts = [
        generate_text(5, 400),
        "Ther 2024, 3.5% (on)!",
        "😀  \n\tthe",
        "on-ther ther!!",
    ]
    texts += ["ther-12 on,2024 $5 10 55"]
    texts += ["ther() [] |> on", "x² ½ ㉑，"]
    assert restore_texts(model, *texts) == texts


def test_viterbi_finds_minimum_cost_path(model):
    rng = random.Random(2)
    ngram_costs = model.characters.costs.astype(int)
    fragments = [*"iidoot10!.-5", "()", "|)", "|_|"]
    text = " ".join(
        "".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(150)
    )
    _, lattice = build_lattice(to_code_points(pa.array([text.replace(" ", "\n")]))[0])
    best_arcs = model.characters.best_arcs(lattice)

    def compute_path_cost(positions, arcs):
        state = total = 0
        glyph_end = -1
        for pos, arc in zip(positions, arcs):
            symbol = int(lattice.symbols[pos, arc])
            total += int(lattice.costs[pos, arc]) * (pos > glyph_end)
            if arc == DRAWING_ARC:
                glyph_end = pos + lattice.strokes[pos]
            if symbol != NO_SYMBOL:
                total += ngram_costs[state * NUM_SYMBOLS + symbol]
                state = (state * NUM_SYMBOLS + symbol) % NUM_STATES if symbol else 0
        return total

    def enumerate_paths(positions):
        if not len(positions):
            return [[]]
        paths = []
        for arc in np.flatnonzero(lattice.costs[positions[0]] != NO_ARC):
            prefix = [
                arc,
                *[SKIPPING_ARC]
                * (lattice.strokes[positions[0]] * (arc == DRAWING_ARC)),
            ]
            paths += [
                prefix + suffix for suffix in enumerate_paths(positions[len(prefix) :])
            ]
        return paths

    assert len(lattice.sizes) > 100 and DRAWING_ARC in best_arcs
    for positions in np.split(np.arange(len(best_arcs)), np.cumsum(lattice.sizes)[:-1]):
        paths = enumerate_paths(positions)
        assert best_arcs[positions].tolist() in paths
        assert compute_path_cost(positions, best_arcs[positions]) == min(
            compute_path_cost(positions, path) for path in paths
        )


def test_restores_word_at_every_offset_in_long_segment(model):
    texts = ["=" * offset + "1d10t" for offset in range(600)]
    assert restore_texts(model, *texts) == [
        text.replace("1d10t", "idiot") for text in texts
    ]
    assert restore_texts(model, "l" + "o" * 100_000 + "53r") == ["loser"]


def test_long_segments_match_minimum_cost_of_unsplit_search(model, monkeypatch):
    rng = random.Random(4)
    ngram_costs = model.characters.costs.tolist()
    fragments = [*"iidoot10!.-5", "()", "|)", "|_|"]
    text = "\n".join(
        "".join(rng.choices(fragments, k=length)) for length in range(5, 900, 30)
    )
    _, lattice = build_lattice(to_code_points(pa.array([text]))[0])
    best_arcs = model.characters.best_arcs(lattice)

    def compute_min_cost(is_allowed):
        totals = {(0, 0): 0}
        positions = zip(lattice.symbols.tolist(), lattice.costs.tolist())
        for pos, (symbols, arc_costs) in enumerate(positions):
            previous_totals, totals = totals, {}
            for (state, to_skip), total in previous_totals.items():
                for arc, cost in (
                    [(SKIPPING_ARC, 0)] if to_skip else enumerate(arc_costs)
                ):
                    if cost == NO_ARC or not is_allowed(pos, arc):
                        continue
                    ngram = state * NUM_SYMBOLS + symbols[arc]
                    next_state = state
                    if symbols[arc] != NO_SYMBOL:
                        cost = cost + ngram_costs[ngram]
                        next_state = ngram % NUM_STATES * (symbols[arc] > 0)
                    node = next_state, (
                        lattice.strokes[pos]
                        if arc == DRAWING_ARC
                        else max(to_skip - 1, 0)
                    )
                    totals[node] = min(total + cost, totals.get(node, math.inf))
        return min(totals.values())

    assert max(lattice.sizes) > 900
    assert compute_min_cost(lambda pos, arc: best_arcs[pos] == arc) == compute_min_cost(
        lambda *_: True
    )
    monkeypatch.setattr(deobfuscation, "_LONGEST_ABREAST", 0)
    assert (model.characters.best_arcs(lattice) == best_arcs).all()


@pytest.mark.parametrize("padding", [0, 1000])
def test_breaks_ties_by_first_candidate_letter(padding):
    uniform_model = CharacterModel(np.zeros(NUM_STATES * NUM_SYMBOLS, np.int16))
    codes, lengths = uniform_model.restore_codes(
        *to_code_points(pa.array(["=" * padding + "x1y6"]))
    )
    assert from_code_points(codes, lengths)[0].as_py() == "=" * padding + "xiyb"


def test_chunking_does_not_change_restored_text_or_scores(model, monkeypatch):
    rng = random.Random(5)
    fragments = [
        "l o s e r",
        "1d10t",
        "a",
        "t.r.a.s.h",
        "\n",
        "①①",
        "漢字。",
        *generate_text(1, 9).split(),
    ]
    texts = pa.array(["", "loser", " ".join(rng.choices(fragments, k=3000)), "on"])
    expected = restore_texts(model, *texts.to_pylist()), model._scores(texts)
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 20)
    restored = transform_texts(
        texts,
        lambda chunk: pa.array(restore_texts(model, *chunk.to_pylist())),
        SAFE_SPLIT_PATTERN,
    )
    assert (restored.to_pylist(), model._scores(texts)) == expected


@pytest.mark.side_by_side
def test_scores_match_python_reference(spark, model):
    def reference_score(text):
        normalized = "".join(
            c if c.isalpha() else " " for c in restore_texts(model, text)[0].lower()
        )
        hazard, words = model.leak, normalized.split()
        for cue, weights in zip(model.cues.to_pylist(), model.weights.reshape(-1, 2)):
            if count := sum(f"{word} ".startswith(cue) for word in words):
                hazard += weights @ np.log1p([count, 100 * (count - 1) / len(words)])
        return 1 - math.exp(-hazard)

    texts = [
        "",
        "idiotic",
        "tra",
        "Loser, loser!",
        "stu stu stu",
        f"1d10t {generate_text(1, 99)} los",
    ]
    texts += [text for _, text, _ in generate_labelled_rows()[:20]]
    actual = collect_sorted_rows(
        create_documents_df(spark, enumerate(texts)).select(
            "doc_id", model.score("text")
        )
    )
    assert [value for _, value in actual] == pytest.approx(
        list(map(reference_score, texts)), rel=1e-5
    )


@pytest.mark.side_by_side
def test_detects_obfuscated_insults_at_any_position_and_handles_edge_cases(
    spark, model
):
    long_text = dict(make_edge_case_rows())[906]
    toxic_rows = [
        (1, "ther 1d10t l o s e r"),
        (2, f"{long_text} $tup1d traaaash"),
        (3, "IDIOT LOSER"),
    ]
    rows = [*toxic_rows, (4, "a1" * 5000), *make_edge_case_rows()]
    scores = collect_sorted_rows(
        create_documents_df(spark, rows).select("doc_id", model.score("text"))
    )
    assert len(scores) == len(rows) and all(0 < score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [1, 2, 3]
    assert dict(scores)[901] == dict(scores)[902] == min(score for _, score in scores)
    restored_df = create_documents_df(spark, [(1, None), (2, "l0ser")]).select(
        model.characters.restore("text")
    )
    assert collect_sorted_rows(restored_df) == [("",), ("loser",)]


@pytest.mark.side_by_side
@pytest.mark.parametrize(("n_rows", "expected"), [(0, 1 / 2), (8, 1 / 10)])
def test_predicts_base_rate_without_toxic_examples(spark, n_rows, expected):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 9)) for n in range(n_rows)]
    )
    labels_df = create_labels_df(spark, [(n, 0) for n in range(n_rows)])
    baseline_model = fit_toxicity_model(
        docs_df, labels_df, fit_character_model(docs_df)
    )
    assert docs_df.select(baseline_model.score("text")).count() == n_rows
    ((score,),) = (
        create_documents_df(spark, [(1, "idiot")])
        .select(baseline_model.score("text"))
        .collect()
    )
    assert score == pytest.approx(expected, rel=0.25)


@pytest.mark.side_by_side
def test_learns_every_insult_in_large_vocabulary(spark):
    # Use random strings as 600 synthetic insults, each with seven prefix features.
    rng = random.Random(3)
    insults = [
        "".join(rng.sample("abcdefghijklmnopqrstuvwxyz", 10)) for _ in range(600)
    ]
    examples = [(insult, 1) for insult in insults] * 6 + [("ther on", 0)] * 12_000
    docs_df = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(examples)]
    )
    labels_df = create_labels_df(
        spark, [(n, toxic) for n, (_, toxic) in enumerate(examples)]
    )
    large_vocab_model = fit_toxicity_model(
        docs_df, labels_df, fit_character_model(docs_df)
    )
    eval_df = create_documents_df(spark, list(enumerate([*insults, "ther on"])))
    scores = collect_sorted_rows(
        eval_df.select("text", large_vocab_model.score("text"))
    )
    assert {text for text, score in scores if score >= 0.7} == set(insults)


@pytest.mark.side_by_side
def test_classifies_holdout_documents(spark, medium_data):
    labels = dict(read_sample_rows(medium_data, "labels", "doc_id", "toxic"))
    rows = collect_sorted_rows(jobs.toxicity(spark, medium_data))
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in rows)
    pairs = [(labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels]
    assert pairs.count((1, 1)) >= 2 * pairs.count((1, 0))
    assert pairs.count((0, 1)) <= 0.03 * len(pairs)
