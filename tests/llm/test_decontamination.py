import random
from itertools import combinations

import pytest

from ledgerwake.llm import decontamination, queries
from ledgerwake.llm.corpus import Corpus
from ledgerwake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.texts import collect_by_doc_id, documents, make_prose, make_text_df


def reference_overlaps(doc, items):
    """Return the overlapping item IDs and covered word count by brute-forcing every alignment."""
    matched_ids, covered_positions = set(), set()
    for item_id, item in enumerate(items):
        ngram_size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 1)
        for doc_start in range(len(doc) - ngram_size + 1 if ngram_size >= 7 else 0):
            for item_start in range(len(item) - ngram_size + 1):
                if (
                    sum(
                        doc[doc_start + i] != item[item_start + i]
                        for i in range(ngram_size)
                    )
                    <= max_mismatches
                ):
                    matched_ids.add(item_id)
                    covered_positions.update(range(doc_start, doc_start + ngram_size))
    return sorted(matched_ids), len(covered_positions)


@pytest.mark.parametrize("filter_bits", [64, 2**28])
def test_seed_search_matches_brute_force(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    items = [
        rng.choices("abc", k=size) for size in (0, 3, 7, 8, 12, 13, 14, 25, 40, 40)
    ]
    docs = [rng.choices("abc", k=rng.randrange(60)) for _ in range(120)]

    benchmark_df = documents(spark, map(" ".join, items), "item_id")
    rows = sorted(
        mark_contamination(
            documents(spark, map(" ".join, docs)), benchmark_df
        ).collect()
    )

    expected = [reference_overlaps(doc, items) for doc in docs]
    assert 10 < sum(row.contaminated for row in rows) < 110
    assert [(row.item_ids, row.overlap_words) for row in rows] == expected


def test_tolerates_two_substitutions_but_not_three(spark):
    words = make_prose(1, 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("x" if i in positions else word for i, word in enumerate(words))
        for positions in substitutions
    ]

    benchmark_df = documents(spark, [make_prose(1, 13)], "item_id")
    marked_df = mark_contamination(documents(spark, texts), benchmark_df)
    assert collect_by_doc_id(marked_df, "contaminated") == [
        len(positions) == 2 for positions in substitutions
    ]


def test_short_item_tolerates_one_substitution_but_not_two(spark):
    items = {size: make_prose(size, size) for size in range(7, 13)}
    cases = [
        (
            " ".join(
                "x" if i in positions else word for i, word in enumerate(item.split())
            ),
            size,
            count,
        )
        for size, item in items.items()
        for count in (0, 1, 2)
        for positions in combinations(range(size), count)
    ]
    docs_df = documents(spark, [text for text, _, _ in cases])

    marked_df = mark_contamination(
        docs_df, make_text_df(spark, items.items(), "item_id")
    )
    assert collect_by_doc_id(marked_df, "item_ids") == [
        [size] if count < 2 else [] for _, size, count in cases
    ]


def test_normalizes_text_and_handles_edge_case_items(spark):
    item = make_prose(1, 20)
    null_id_item = make_prose(2, 20)
    items = [(1, item), (1, item), (None, null_id_item), (3, None), (4, "")]
    clean_texts = [None, "", make_prose(3, 50), item[:50], item[-50:]]
    contaminated_texts = [
        item.upper().replace(" ", ",\n"),
        f"{make_prose(4, 9)} {null_id_item}!",
    ]

    cleaned_df = drop_contaminated(
        documents(spark, clean_texts + contaminated_texts),
        make_text_df(spark, items, "item_id"),
    )
    assert collect_by_doc_id(cleaned_df, "text") == clean_texts


def test_lists_ids_of_all_duplicate_items(spark):
    duplicates = [make_prose(1, 20)] * 300
    marked_df = mark_contamination(
        documents(spark, duplicates), documents(spark, duplicates, "item_id")
    )
    assert collect_by_doc_id(marked_df, "item_ids") == [list(range(300))] * 300


def test_duplicate_items_do_not_cause_join_fan_out(spark):
    docs_df = documents(spark, [make_prose(1, 20)] * 300)

    def count_overlaps(num_copies):
        benchmark_df = documents(spark, [make_prose(1, 20)] * num_copies, "item_id")
        passage_index = decontamination._build_passage_index(
            benchmark_df, OverlapConfig()
        )
        return decontamination._find_overlapping_words(
            docs_df, passage_index, OverlapConfig()
        ).count()

    assert count_overlaps(300) == count_overlaps(1)


def test_shared_passage_match_lists_all_non_null_item_ids(spark):
    shared_passage = make_prose(1, 60)
    null_id_item = make_prose(2, 20)
    items = [
        (
            item_id,
            f"{make_prose(item_id, 9)} {shared_passage} {make_prose(item_id + 10, 9)}",
        )
        for item_id in (5, 6, 7)
    ]
    docs_df = documents(spark, [" ".join(shared_passage.split()[20:35]), null_id_item])

    marked_df = mark_contamination(
        docs_df, make_text_df(spark, [*items, (None, null_id_item)], "item_id")
    )
    assert sorted(marked_df.drop("text").collect()) == [
        (0, True, [5, 6, 7], 15),
        (1, True, [], 20),
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("111111",))


def test_detects_benchmark_passages_in_sample(spark, sample_dir, sample_texts):
    items = [row.text for row in Corpus(spark, sample_dir).benchmark().collect()]
    exact_match_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if any(item in text for item in items)
    }
    overlaps_df = queries.benchmark_overlaps(spark, sample_dir)
    contaminated_ids = set(
        collect_by_doc_id(overlaps_df.filter("contaminated"), "doc_id")
    )
    assert (
        exact_match_ids
        and exact_match_ids <= contaminated_ids
        and len(contaminated_ids) < 0.06 * len(sample_texts)
    )
