import pyarrow as pa
import pytest

from milekeeper.llm.decontamination import find_contamination
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    apply_document_rules,
    create_documents_df,
    generate_text,
    table,
)

QUESTION_WORDS = generate_text(1, 30).split()
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION_WORDS)),
    (1, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[15:])),
    (2, "Second, VERSION!"),
    (3, "one"),
    (4, generate_text(4, 7)),
    (5, "la " * 14),
    (6, None),
    (7, " ... "),
    (None, generate_text(8, 12)),
    (9, generate_text(9, 60, ["x", "y"])),
    (11, "ÄÖ 😀 and all"),
    (12, "äö 😀"),
]
ROWS = [
    *(
        (
            i,
            f"{generate_text(50 + i, i % 4)} {' '.join(QUESTION_WORDS[i : i + 10])} {generate_text(i, i % 3)}",
        )
        for i in range(21)
    ),
    *(
        (
            100 + i,
            f"{generate_text(i, 9)} {' '.join(QUESTION_WORDS[i : i + 9])} {generate_text(i, 9)}",
        )
        for i in range(22)
    ),
    *((200 + i, generate_text(100 + i, 40, ["x", "y"])) for i in range(40)),
    (300, "_\0-\n".join(QUESTION_WORDS).title()),
    (301, f"{generate_text(20, 50_000)} {generate_text(4, 7)} {generate_text(8, 12)}"),
    (302, "la " * 9),
    (303, "La, " * 500),
    (304, generate_text(4, 6)),
    *EDGE_CASE_ROWS,
]


def create_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def run_decontamination(spark, rows, items, **options):
    results = collect_by_id(
        find_contamination(
            create_documents_df(spark, rows),
            create_benchmark_df(spark, items),
            **options,
        )
    )
    return {doc_id: tuple(row)[1:] for doc_id, row in results.items()}


@pytest.mark.parametrize("gram", [2, 5, 10])
def test_contamination_matches_brute_force(spark, gram):
    assert run_decontamination(
        spark, ROWS, BENCHMARK_ITEMS, gram=gram
    ) == brute_force.compute_contamination(apply_document_rules(ROWS), BENCHMARK_ITEMS)


def test_finds_items_of_any_length_at_any_offset_including_document_end(spark):
    items = [
        (size, " ".join(f"w{size}x{i}" for i in range(size))) for size in range(1, 16)
    ]
    padded_texts = [
        f"{'before ' * prefix_length}{text}{' after' * suffix_length}"
        for _, text in items
        for prefix_length in (*range(9), *range(105, 125))
        for suffix_length in (0, 1, 5)
    ]
    rows = list(enumerate(padded_texts))
    assert run_decontamination(spark, rows, items) == brute_force.compute_contamination(
        apply_document_rules(rows), items
    )


def test_contamination_matches_brute_force_without_broadcast(unbroadcast):
    assert run_decontamination(
        unbroadcast, ROWS, BENCHMARK_ITEMS
    ) == brute_force.compute_contamination(apply_document_rules(ROWS), BENCHMARK_ITEMS)


def test_empty_tables(spark):
    assert run_decontamination(spark, [], BENCHMARK_ITEMS) == {}
    assert run_decontamination(
        spark, EDGE_CASE_ROWS, []
    ) == brute_force.compute_contamination(apply_document_rules(EDGE_CASE_ROWS), [])
