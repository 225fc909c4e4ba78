import pytest

from keyfold.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from keyfold.runtime import create_local_df
from tests.llm.brute_force import benchmark_words, contamination
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)

# Synthetic benchmark questions.
QUESTION = generate_text("question", 30)
ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Two WORDS"),
    (3, "a " * 12),
    (None, "nameless Élan"),
]
ITEMS += [
    (4, None),
    (5, "?!"),
    *((100 + n, generate_text(n, 3 + n, 4)) for n in range(12)),
]
TEXTS = [
    f"Before, {QUESTION} -- after",
    "-".join(QUESTION.split()[3:13]),
    " ".join(QUESTION.split()[3:12]),
    "one two\n\twords; two",
    "words nameless Élan, nameless élan",
    *EDGE_CASE_TEXTS,
    *(generate_text(-n, 200, 4) for n in range(1, 20)),
]


def make_benchmark_df(spark, items=ITEMS):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(
    ("window", "part_bytes"), [(10, 1 << 20), (3, 1 << 20), (10, 400)]
)
def test_contamination_matches_brute_force_regardless_of_part_size(
    spark, window, part_bytes
):
    docs = with_clashing_columns(make_documents_df(spark, TEXTS))
    actual = collect_dicts(
        find_contamination(
            docs, make_benchmark_df(spark), window, part_bytes=part_bytes
        )
    )
    assert {row.pop("doc_id"): tuple(row.values()) for row in actual} == {
        n: contamination(text, ITEMS, window) for n, text in enumerate(TEXTS)
    }


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (None, QUESTION),
        (2, "clean"),
        (2, "clean"),
        (None, None),
    ]
    docs = with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string")
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark))
    assert collect_dicts(clean_df) == collect_dicts(docs)[
        3:
    ] and "Exchange" not in get_executed_plan(clean_df)


def test_longest_matches_agree_with_brute_force(spark):
    items = [(n, generate_text(n, 25, 6)) for n in range(4)]
    texts = [generate_text(-n, 80, 6) for n in range(1, 9)] + [None]
    texts.append(items[0][1])
    expected = {}
    for item_id, item in items:
        item = benchmark_words(item)
        for item_start in range(len(item)):
            matches = [
                (-length, doc_id, doc_start)
                for doc_id, words in enumerate(map(benchmark_words, texts))
                for doc_start in range(len(words))
                for length in range(1, len(item) - item_start + 1)
                if words[doc_start : doc_start + length]
                == item[item_start : item_start + length]
            ]
            expected |= {(str(item_id), item_start): min(matches)} if matches else {}
    actual = collect_dicts(
        find_longest_matches(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        )
    )
    assert {
        (r["item_id"], r["item_word"]): (-r["length"], r["doc_id"], r["doc_word"])
        for r in actual
    } == expected


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).collect()
        == []
    )
    assert drop_contaminated(
        make_documents_df(spark, TEXTS), make_benchmark_df(spark, [])
    ).count() == len(TEXTS)
    assert (
        find_longest_matches(
            make_documents_df(spark, TEXTS), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
