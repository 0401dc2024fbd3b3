import string
import unicodedata
from functools import cache

import pyarrow as pa
import pytest

from tallypoint import limits
from tallypoint.llm.decontamination import (
    ContainmentSearch,
    ItemIndex,
    drop_contaminated,
    flag_contamination,
)
from tallypoint.llm.queries import benchmark_leaks
from tallypoint.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_executed_plan,
    generate_prose,
    perturb_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import setting, get_test_data_dir

BENCHMARK_ITEMS = [
    (item_id, generate_prose(num_words, f"item {item_id}"))
    for item_id, num_words in enumerate([5, 6, 14, 37, 60, 300])
]


def split_normalized_words(text):
    def add_word_boundaries(char):
        if char in "。，？「」":
            return " "
        is_unspaced_script = unicodedata.name(char, "").startswith(
            ("CJK", "HIRAGANA", "KATAKANA", "THAI")
        )
        return f" {char} " if is_unspaced_script else char

    words = split_words("".join(map(add_word_boundaries, text or "")))
    return [word for raw in words if (word := raw.lower().strip(string.punctuation))]


@cache
def shingle_set(text, width):
    words = split_normalized_words(text)
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def brute_force_leaks(text, items):
    containment_scores = set()
    for item_id, item in items:
        item_shingles = next(
            filter(None, (shingle_set(item, width) for width in range(5, 0, -1))), None
        )
        if item_shingles:
            containment_scores.add(
                (
                    item_id,
                    len(item_shingles & shingle_set(text, len(min(item_shingles))))
                    / len(item_shingles),
                )
            )
    return sorted(
        (item_id, score) for item_id, score in containment_scores if score >= 0.5
    )


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("limit", ["4000000", "700"])
def test_leaks_match_brute_force_with_single_or_multiple_pages(spark, limit):
    texts = [
        generate_prose(200, "clean"),
        " ".join(item for _, item in BENCHMARK_ITEMS),
    ]
    for item_id, item in BENCHMARK_ITEMS:
        variants = [
            item,
            item.upper().replace(" ", ",\n"),
            perturb_text(item, 2, item_id),
            item[:60],
        ]
        texts += [
            f"{generate_prose(900, item_id)} {passage} {generate_prose(77, -item_id)}"
            for passage in variants
        ]
    items = BENCHMARK_ITEMS + [BENCHMARK_ITEMS[2], (7, None), (8, ""), (9, "one")]
    docs = with_conflicting_columns(make_documents_df(spark, texts + EDGE_CASE_ROWS))
    with setting(spark, limits.MAX_BROADCAST_VALUES.setting, limit):
        rows = flag_contamination(docs, make_benchmark_df(spark, items)).collect()
    assert (
        len(rows) == len(texts + EDGE_CASE_ROWS)
        and sum(row.contaminated for row in rows) > 15
    )
    for row in rows:
        assert list(map(tuple, row.leaks)) == brute_force_leaks(row.text, items)


def test_short_and_unspaced_items_match_brute_force(spark):
    # Synthetic questions written for this test.
    chinese = "请问世界上最长的河流是哪一条，它一共流经多少个国家？"
    items = [
        "Guernica",
        "Paris, France",
        "Name three primes.",
        "Who painted Guernica first?",
    ]
    items += [
        chinese,
        "东京タワーの高さは何メートルですか",
        "ประเทศไทยมีกี่จังหวัด",
        "长江",
        "?!",
    ]
    texts = [
        *items,
        "Who painted",
        "first Guernica painted who",
        "France, Paris",
        chinese[:9],
    ]
    texts += [
        f"{generate_prose(500, item_id)} {item.upper()} {generate_prose(9, item_id)}"
        for item_id, item in enumerate(items)
    ]
    texts += [
        f"今天我们学习「{chinese.replace('河流', '江河')}」然后下课。",
        "他去过长江三次",
    ]
    item_rows = list(enumerate(items))
    rows = flag_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, item_rows)
    ).collect()
    assert [row.contaminated for row in rows[:9]] == [True] * 8 + [False]
    assert [[leak.item_id for leak in row.leaks] for row in rows[-2:]] == [[4], [7]]
    for row in rows:
        assert list(map(tuple, row.leaks)) == brute_force_leaks(row.text, item_rows)


def test_detects_half_containment_across_noncontiguous_fragments():
    items = [
        generate_prose(24 + item_id % 40, f"item {item_id}") for item_id in range(150)
    ]
    texts = []
    for item_id, item in enumerate(items):
        words = item.split()
        fragments = (
            " ".join(words[start : start + 5]) for start in range(0, len(words) - 4, 2)
        )
        texts.append(
            " ".join(
                f"{fragment} {generate_prose(70, fragment)}" for fragment in fragments
            )
        )
    index = ItemIndex(
        pa.table({"item_id": range(150), "text": items}), ContainmentSearch()
    )
    leaks_per_doc = index.leaks(pa.array(texts)).to_pylist()
    assert [[leak["item_id"] for leak in leaks] for leaks in leaks_per_doc] == [
        [item_id] for item_id in range(150)
    ]


def test_drop_contaminated_preserves_columns_without_shuffle(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [BENCHMARK_ITEMS[3][1], generate_prose(50, 1), None])
    )
    clean_df = drop_contaminated(
        docs, make_benchmark_df(spark, [(None, BENCHMARK_ITEMS[3][1])])
    )
    assert clean_df.collect() == docs.filter("doc_id > 0").collect()
    assert (
        "Exchange" not in get_executed_plan(clean_df)
        and get_executed_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_tables_produce_no_leaks(spark):
    assert (
        flag_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_query_matches_brute_force(spark):
    data_dir = get_test_data_dir("sf0.001")
    items = read_table(spark, data_dir, "benchmark").collect()
    docs = read_table(spark, data_dir, "documents")
    rows = benchmark_leaks(spark, data_dir).join(docs, "doc_id").collect()
    assert any(row.contaminated for row in rows)
    assert all(
        list(map(tuple, row.leaks)) == brute_force_leaks(row.text, items)
        for row in rows
    )
