"""Tests for text quality metrics and boilerplate line removal."""

import random
from collections import Counter

from payout_directory.llm.quality import (
    QualityRules,
    filter_documents,
    evaluate_quality,
    text_metrics,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    preserves_colliding_columns,
    generate_text,
    uses_python_udf,
    with_colliding_columns,
)
from tests.support import assert_rows, evaluate_expression


def measures(text):
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len(b"".join(words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "é🏦",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\v",
        " ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        "",
        " \n \n",
        "a b c",
        "a a a a",
        "ab c d a bc d",
        "la " * 100_000,
        generate_text(1, 100_000),
    ]
    actual = evaluate_expression(spark, text_metrics("value"), [*texts, None])
    assert [tuple(row) for row in actual] == [*map(measures, texts), (0,) * 5]


def test_removes_boilerplate_only_on_hosts_above_frequency_threshold(
    spark, many_partitions
):
    footers = [
        "Page 1 of the site",
        "PAGE 2  of the site ",
        "\tpage 3 of\tthe site\r",
        *["Page 4 of the site"] * 2,
    ]
    texts = (
        f"{generate_text(doc_id, 60)}\n\n{footer}\nEnd {generate_text(-doc_id - 1, 1)}"
        for doc_id, footer in enumerate(footers)
    )
    rows = [(doc_id, text, None, "busy") for doc_id, text in enumerate(texts)]
    rows += [
        (
            doc_id,
            f"{generate_text(doc_id, 60)}\nPage 1 of the site\nPage 1 of the site",
            None,
            "quiet",
        )
        for doc_id in range(10, 14)
    ]
    actual = collect_by_id(evaluate_quality(documents(spark, rows)))
    for doc_id, text, _, host in rows:
        expected = (
            (text.replace(f"{footers[doc_id]}\n", ""), 1, 5)
            if host == "busy"
            else (text, 0, 0)
        )
        assert (
            actual[doc_id].clean_text,
            actual[doc_id].n_removed_lines,
            actual[doc_id].n_removed_words,
        ) == expected
        assert actual[doc_id].kept


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(spark):
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 5) + "\nshared" * (doc_id < 6))
            for doc_id in range(20)
        ],
    )
    for rules, expected_count in [
        (QualityRules(line_share=0.3), 0),
        (QualityRules(line_share=0.3, max_allowance=5), 6),
    ]:
        assert (
            evaluate_quality(docs, rules=rules).filter("n_removed_lines > 0").count()
            == expected_count
        )


def test_drops_boilerplate_heavy_short_and_repetitive_texts_but_keeps_duplicates(spark):
    boilerplate = generate_text(0, 60)
    rows = [
        (doc_id, f"{boilerplate}\n{generate_text(doc_id, num_words)}")
        for doc_id, num_words in enumerate([10, 59, 60, 200, 200], start=1)
    ]
    rows += [
        (6, generate_text(6, 49)),
        (7, generate_text(7, 50)),
        (8, "spam and eggs " * 30),
        (9, None),
        (10, ""),
    ]
    rows += [(doc_id, generate_text(99, 60)) for doc_id in range(20, 40)]
    quality_df = evaluate_quality(documents(spark, rows))
    assert_rows(quality_df.filter("depleted"), [(1,), (2,)], "doc_id")
    assert_rows(quality_df.filter("base_failed"), [(6,), (8,), (9,), (10,)], "doc_id")
    assert_rows(quality_df.filter("kept"), zip([3, 4, 5, 7, *range(20, 40)]), "doc_id")
    assert not uses_python_udf(quality_df)


def test_handles_edge_cases_and_column_name_collisions(spark, either_join):
    rows = [
        (doc_id, f"{generate_text(seed, 60)}\nfooter")
        for seed, doc_id in enumerate([None, None, 1, 1, 2])
    ] * 2
    docs = with_colliding_columns(documents(spark, [*rows, (3, None)]), "kept")
    quality_df = evaluate_quality(docs)
    filtered_df = filter_documents(docs)
    assert_rows(quality_df, [(True, 1)] * 10 + [(False, 0)], "kept", "n_removed_words")
    assert (
        preserves_colliding_columns(quality_df)
        and preserves_colliding_columns(filtered_df)
        and filtered_df.dtypes == docs.dtypes
    )
    assert_rows(
        filtered_df,
        [(doc_id, text.removesuffix("\nfooter"), "own") for doc_id, text in rows],
        "doc_id",
        "text",
        "kept",
    )
    assert filter_documents(docs.limit(0)).isEmpty()
