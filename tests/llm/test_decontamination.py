"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import pytest

from schoolsignal.llm import decontamination
from schoolsignal.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.helpers import create_df, collect_records, values, without_broadcasts
from tests.llm.corpus import (
    assert_rows_preserved,
    create_edge_case_documents,
    create_documents,
    apply_random_edits,
    generate_text,
    generate_words,
)
from tests.llm.test_arrays import smith_waterman


def create_benchmark(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def test_scores_and_spans_for_copied_reworded_and_partial_items(spark):
    item = generate_words(0, 40)
    reworded = ["other" if pos % 5 == 2 else word for pos, word in enumerate(item)]
    passages = [" ".join(item), ", ".join(item).upper(), " ".join(reworded)]
    passages += [" ".join(words) for words in (item[:20], item[:19], item[::-1])]
    docs = create_documents(
        spark, [f"{'before ' * 7}{passage} after after" for passage in passages]
    )
    leaks = find_leaks(docs, create_benchmark(spark, [(9, " ".join(item))]))
    assert values(leaks, "doc_id", "item_id", "score", "first_word", "end_word") == [
        (0, 9, 1.0, 7, 47),
        (1, 9, 1.0, 7, 47),
        (2, 9, (2 * 32 - 8) / 80, 7, 47),
        (3, 9, 0.5, 7, 27),
    ]


def test_leaks_match_brute_force_alignment(spark):
    items = [" ".join(generate_words(seed, 40)) for seed in range(8)]
    texts = [
        " ".join(
            [
                *generate_words(100 + n, 30),
                apply_random_edits(items[n % 8], n // 2, n),
                *generate_words(200 + n, 30),
            ]
        )
        for n in range(30)
    ]
    scores = [
        (doc_id, item_id, smith_waterman(pattern.split(), text.split()) / 80)
        for doc_id, text in enumerate(texts)
        for item_id, pattern in enumerate(items)
    ]
    with without_broadcasts(spark):
        leaks = find_leaks(
            create_documents(spark, texts), create_benchmark(spark, enumerate(items))
        )
    assert values(leaks, "doc_id", "item_id", "score") == [
        row for row in scores if row[2] >= 0.5
    ]


def test_detects_copies_without_a_shared_4gram(spark):
    item = generate_words(0, 40)
    edits = [(4, "other"), (3, "other"), (4, ""), (3, "{} extra")]
    copies = [
        " ".join(
            replacement.format(word) if pos % step == 0 else word
            for pos, word in enumerate(item, 1)
        )
        for step, replacement in edits
    ]
    docs = create_documents(
        spark, [f"{'before ' * 500}{copy} after" for copy in copies]
    )
    leaks = find_leaks(docs, create_benchmark(spark, [(9, " ".join(item))]))
    assert values(leaks, "doc_id", "score", "first_word") == [
        (doc_id, smith_waterman(item, copy.split()) / 80, 500)
        for doc_id, copy in enumerate(copies)
    ]


def test_flags_widely_leaked_item_but_not_shared_template(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ALWAYS_RARE", 3)
    template = " ".join(generate_words(50, 30))
    items = [f"{template} {' '.join(generate_words(seed, 12))}" for seed in range(12)]
    texts = [
        f"{generate_text(n, 20)} {items[0] if n < 120 else template}"
        for n in range(100, 140)
    ]
    flagged = flag_contaminated(
        create_documents(spark, texts), create_benchmark(spark, enumerate(items))
    )
    assert values(flagged.filter("contaminated"), "doc_id", "n_items") == [
        (n, 1) for n in range(20)
    ]


@pytest.mark.parametrize(("length", "copies"), [(150, 1), (20, 1), (150, 101)])
def test_shared_passage_matches_every_item_containing_it(spark, length, copies):
    passage = " ".join(generate_words(50, length))
    items = [f"{passage} {' '.join(generate_words(seed, 10))}" for seed in range(12)]
    docs = create_documents(spark, [f"page{n} {passage} end" for n in range(copies)])
    flagged = flag_contaminated(docs, create_benchmark(spark, enumerate(items)))
    assert (
        values(flagged, "n_items", "best_score")
        == [(12, length / (length + 10))] * copies
    )


def test_handles_edge_case_documents_and_items(spark):
    docs = create_edge_case_documents(spark)
    last_words = " ".join(generate_text(20, 60_000).split()[-30:])
    items = [
        (1, last_words),
        (1, last_words),
        (None, generate_text(21, 30)),
        (2, generate_text(23, 30)),
    ]
    items = create_benchmark(
        spark,
        [
            *items,
            (3, generate_text(25, 30)),
            (4, generate_text(25, 30)),
            (5, None),
            (6, "x"),
        ],
    )
    flagged = flag_contaminated(docs, items)
    actual = values(flagged.filter("contaminated"), "doc_id", "n_items", "best_score")
    assert actual == [
        (None, 1, 1.0),
        (20, 1, 1.0),
        (23, 1, 1.0),
        (25, 2, 1.0),
        (25, 2, 1.0),
    ]
    assert_rows_preserved(flagged, docs)

    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert values(clean_docs, "doc_id") == [None, 0, 1, 2, 3, 4, 5, 6, 23]


def test_empty_benchmark_flags_no_documents(spark):
    flagged = flag_contaminated(
        create_documents(spark, [generate_text(0, 50)]), create_benchmark(spark, [])
    )
    assert values(flagged, "contaminated", "n_items", "best_score") == [(False, 0, 0.0)]


def test_empty_input_returns_no_rows(spark):
    items = create_benchmark(spark, [(1, generate_text(0, 9))])
    assert collect_records(flag_contaminated(create_documents(spark, []), items)) == []
