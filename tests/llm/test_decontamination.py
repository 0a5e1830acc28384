import re
from collections import Counter

from gatelag.llm import queries
from gatelag.llm.decontamination import decontaminate, find_leaks, flag_contamination
from tests.llm.support import (
    BENCHMARK,
    make_df,
    get_physical_plan,
    prose,
    stored,
    count_rows_by,
    with_conflicting_columns,
)

# The questions are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to school and then runs another {3} {2} with {4}. If {5} does the same on every day of the "
    "term, how far has she gone after {6} trips?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", 3, "km", 2, "Bob", "Alice", 40)
SHORT_QUESTION = "what is the capital of atlantis"


def test_finds_leaks_despite_formatting_and_slot_changes(spark):
    passages = {
        1: ORIGINAL_QUESTION,
        2: ORIGINAL_QUESTION.upper().replace(" ", "!!\n"),
        3: ORIGINAL_QUESTION.title(),
        4: QUESTION_TEMPLATE.format(
            "Maria", "1,200.5", "yards", "seven", "Chen", "Maria", 12
        ),
        5: " ".join(ORIGINAL_QUESTION.split()[10:23]),
        6: f"{SHORT_QUESTION}?",
        7: " ".join(ORIGINAL_QUESTION.split()[10:22]),
        8: "what is the capital of nowhere, yes or no",
    }
    docs = make_df(
        spark,
        [
            (doc_id, f"{prose(50, doc_id)} {text} {prose(9, 0)}")
            for doc_id, text in passages.items()
        ],
    )
    leaks = find_leaks(
        docs,
        make_df(
            spark,
            [(10, ORIGINAL_QUESTION), (11, SHORT_QUESTION), (12, "yes or no")],
            BENCHMARK,
        ),
    )
    assert sorted(
        count_rows_by(
            leaks, "doc_id", "item_id", "matched_tokens", "changed_slots"
        ).elements()
    ) == [
        (1, 10, 33, 0),
        (2, 10, 33, 0),
        (3, 10, 33, 0),
        (4, 10, 33, 6),
        (5, 10, 13, 0),
        (6, 11, 6, 0),
    ]


def test_slots_must_be_consistent(spark):
    template = "{} gave {} apples to {} and then {} took them all back again"
    texts = [
        template.format(*slots)
        for slots in (
            ("Cy", 9, "Di", "Cy"),
            ("Cy", 9, "Di", "Ed"),
            ("Cy", 9, "Cy", "Cy"),
        )
    ]
    benchmark = make_df(
        spark, [(1, template.format("Ann", 4, "Bob", "Ann"))], BENCHMARK
    )
    assert count_rows_by(
        find_leaks(make_df(spark, enumerate(texts)), benchmark), "doc_id"
    ) == {(0,): 1}


def test_numeric_sequence_requires_exact_match(spark):
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 20))) for start in (0, 100)
    )
    leaks = find_leaks(
        make_df(spark, [(1, numbers), (2, other_numbers)]),
        make_df(spark, [(1, numbers)], BENCHMARK),
    )
    assert count_rows_by(leaks, "doc_id") == {(1,): 1}


def test_slot_heavy_questions_match_with_different_slot_values(spark):
    # The questions and the table are synthetic test data.
    race_template = (
        "{} ran {} km in {} minutes. {} ran {} km in {} minutes. Who ran faster?"
    )
    mean_template = "Find the mean of" + " {}" * 20
    table_template = "{} {} {} {} {} {} {} total " * 2
    items = [
        race_template.format("Ann", 3, 20, "Bob", 5, 30),
        mean_template.format(*range(20)),
        table_template.format(*range(14)),
    ]
    texts = [
        race_template.format("Eva", 4, 25, "Tom", 6, 45),
        mean_template.format(*range(100, 120)),
        table_template.format(*range(100, 114)),
        items[2],
        race_template.format("Eva", 4, 25, "Eva", 6, 45),
        "Eva ran 4 km in 25 minutes. Tom ran home.",
        " ".join(map(str, range(100, 200))),
    ]
    leaks = find_leaks(
        make_df(spark, enumerate(texts)), make_df(spark, enumerate(items), BENCHMARK)
    )
    assert count_rows_by(
        leaks, "doc_id", "item_id", "matched_tokens", "changed_slots"
    ) == Counter([(0, 0, 17, 6), (1, 1, 24, 20), (3, 2, 16, 0)])


def test_question_matches_despite_inconsistent_trailing_numbers(spark):
    # The question is synthetic test data.
    template = "{0} rolls a die while {1} writes down what {0} gets and asks for the mode of {2}"
    docs = make_df(spark, [(1, template.format("Eva", "Tom", "2 3 4 5 6 1 6 1 6"))])
    benchmark = make_df(
        spark, [(1, template.format("Ann", "Bob", "1 2 3 4 1 1 2 2 1"))], BENCHMARK
    )
    assert count_rows_by(find_leaks(docs, benchmark), "doc_id", "matched_tokens") == {
        (1, 17 + 4): 1
    }


def test_shared_instruction_does_not_cause_join_explosion(spark):
    """Aligning every document with every benchmark item would produce over a billion rows."""
    instruction = prose(20, "instruction")
    n_items = 1500
    n_docs = 9000
    benchmark = make_df(
        spark,
        [(n, f"{instruction} {prose(10, f'item {n}')}") for n in range(n_items)],
        BENCHMARK,
    )
    texts = [
        f"{prose(n % 7, n)} {instruction} {prose(3, f'after {n}')}"
        for n in range(n_docs)
    ]
    texts += [f"{instruction} {prose(10, 'item 5')}", prose(12, "instruction")]
    result = flag_contamination(make_df(spark, enumerate(texts)), benchmark)
    expected = {
        (n_items, 20 * n_items): n_docs,
        (n_items, 20 * n_items + 10): 1,
        (0, 0): 1,
    }
    assert count_rows_by(result, "n_items", "matched_tokens") == expected


def test_corpus_contamination_matches_brute_force_ngram_search(spark, medium_dir):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"[^\W\d_]+|\d+", text.lower()))

    items = [
        normalize_text(text).split()
        for (text,) in stored(medium_dir, "benchmark", "text")
    ]
    ngrams = {
        " ".join(words[start : start + 13])
        for words in items
        for start in range(len(words) - 12)
    }
    texts = {
        doc_id: f" {normalize_text(text)} "
        for doc_id, text in stored(medium_dir, "documents", "doc_id", "text")
    }
    expected = Counter(
        (doc_id, any(f" {ngram} " in text for ngram in ngrams))
        for doc_id, text in texts.items()
    )
    result = queries.benchmark_contamination(spark, medium_dir)
    assert count_rows_by(result, "doc_id", "contaminated") == expected and any(
        contaminated for _, contaminated in expected
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result))


def test_edge_case_rows(spark):
    long_text = f"{prose(200_000, 'long')} {'1,' * 50_000} {ORIGINAL_QUESTION}"
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                (1, None),
                (2, ""),
                (3, SHORT_QUESTION),
                (3, SHORT_QUESTION),
                (None, SHORT_QUESTION),
                (4, long_text),
            ],
        )
    )
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (2, None),
        (3, ""),
    ]
    benchmark = with_conflicting_columns(make_df(spark, items, BENCHMARK))
    assert count_rows_by(
        flag_contamination(docs, benchmark), "doc_id", "n_items"
    ) == Counter([(1, 0), (2, 0), (3, 1), (3, 1), (None, 0), (4, 1)])
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns and count_rows_by(
        clean_docs, "doc_id"
    ) == Counter([(1,), (2,), (None,)])


def test_empty_documents_or_benchmark(spark):
    docs = make_df(spark, [(1, ORIGINAL_QUESTION)])
    benchmark = make_df(spark, [(1, ORIGINAL_QUESTION)], BENCHMARK)
    assert flag_contamination(docs.limit(0), benchmark).collect() == []
    assert count_rows_by(
        flag_contamination(docs, benchmark.limit(0)), "doc_id", "contaminated"
    ) == {(1, False): 1}
