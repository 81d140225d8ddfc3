import math
import random
import string
import threading

import pytest
from pyspark.sql.functions import count, count_if

from meetmill.llm import line_dedup, linking
from meetmill.llm.line_dedup import LineMatchConfig, deduplicate_lines
from meetmill.session import session_settings
from tests.llm.corpora import (
    assert_no_python,
    components,
    apply_random_edits,
    generate_text,
    table,
)
from tests.support import assert_rows_equal


def deduplicate_lines_brute_force(texts: list[str]) -> list[str]:
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    shingle_sets = [
        {line[n : n + 8] for n in range(max(len(line) - 7, 1))} for _, line in lines
    ]
    labels = components(
        len(lines),
        lambda a, b: 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b]),
    )
    retained_lines = [line for i, line in enumerate(lines) if labels[i] == i]
    return [
        "\n".join(line for doc_id, line in retained_lines if doc_id == target_id)
        for target_id in range(len(texts))
    ]


@pytest.mark.parametrize("crowd_probes", [0, linking.CROWD_PROBES])
def test_matches_brute_force(spark, monkeypatch, crowd_probes):
    monkeypatch.setattr(linking, "CROWD_PROBES", crowd_probes)
    rng = random.Random(2)
    originals = [
        generate_text(rng, rng.randint(8, 60), "ka lö mi né ru 漢 te 😀 wi zu bar den")
        for _ in range(25)
    ]
    lines = [
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 4))
        for _ in range(240)
    ]
    mutated_line = generate_text(rng, 60)
    for _ in range(30):
        lines.append(mutated_line := apply_random_edits(rng, mutated_line, 2))
    rng.shuffle(lines)
    texts = ["\n".join(lines[n : n + 5]) for n in range(0, len(lines), 5)]
    result = deduplicate_lines(table(spark, enumerate(texts)))
    assert [
        row["text"] for row in sorted(result.collect())
    ] == deduplicate_lines_brute_force(texts)
    assert_no_python(result)


def make_boilerplate_line(member_id: int, rng: random.Random) -> str:
    return f"This entry was posted by member {member_id} and is filed under general news, ref {rng.randrange(10**6)}"


def test_templated_lines_match_brute_force(spark):
    rng = random.Random(23)
    texts = [
        "\n".join(
            make_boilerplate_line(rng.randrange(10_000, 14_000), rng) for _ in range(10)
        )
        for _ in range(90)
    ]
    result = sorted(deduplicate_lines(table(spark, enumerate(texts))).collect())
    assert [row["text"] for row in result] == deduplicate_lines_brute_force(texts)
    assert sum(row["lines_removed"] for row in result) > 50


def test_candidate_pairs_grow_subquadratically_for_templated_lines(spark, monkeypatch):
    original_tiled_candidates = linking._tiled_candidates
    pair_counts = {}

    def spy_tiled_candidates(block_members, comparison):
        blocks = (
            block_members.groupBy("block").agg(count("*"), count_if("anchor")).collect()
        )
        pair_counts[num_lines] += sum(
            math.comb(size, 2) - math.comb(size - num_anchors, 2)
            for _, size, num_anchors in blocks
        )
        return original_tiled_candidates(block_members, comparison)

    monkeypatch.setattr(linking, "_tiled_candidates", spy_tiled_candidates)
    for num_lines in (20_000, 40_000):
        rng, pair_counts[num_lines] = random.Random(24), 0
        deduplicate_lines(
            table(
                spark,
                [
                    (doc_id, make_boilerplate_line(doc_id, rng))
                    for doc_id in range(num_lines)
                ],
            )
        )
        assert pair_counts[num_lines] < 20 * num_lines
    assert pair_counts[40_000] < 3 * pair_counts[20_000]


def test_recall_at_threshold_holds_across_line_lengths(spark):
    rng, texts = random.Random(19), []
    for num_shingles in (10, 40, 400):
        lines = [
            "".join(rng.choices(string.ascii_letters, k=num_shingles + 7))
            for _ in range(700)
        ]
        texts.append("\n".join(lines + [line[: -num_shingles // 5] for line in lines]))
    for row in deduplicate_lines(table(spark, enumerate(texts))).collect():
        assert 0.98 * 700 <= row["lines_removed"] <= 700


def test_edge_case_rows(spark):
    long_line = generate_text(random.Random(3), 40_000)
    rows = [
        (None, "first\n\n first \r\nsecond", "a", -1),
        (1, None, "b", -1),
        (2, "", "c", -1),
        (3, "second\n \nthird\n", "d", -1),
        (3, "second\n \nthird\n", "d", -1),
        (3, "other text of the same id", "e", -1),
        (4, "third\nfirst", None, -1),
        (5, long_line, "f", -1),
        (6, f"{long_line} more\nend", "g", -1),
    ]
    result = deduplicate_lines(
        table(spark, rows, "doc_id long, text string, kept string, lines_removed int")
    )
    assert result.columns == ["doc_id", "text", "kept", "lines_removed"]
    assert_rows_equal(
        result,
        [
            (None, "first\n\nsecond", "a", 1),
            (1, None, "b", 0),
            (2, "", "c", 0),
            (3, " \nthird\n", "d", 1),
            (3, " \nthird\n", "d", 1),
            (3, "other text of the same id", "e", 0),
            (4, "", None, 2),
            (5, long_line, "f", 0),
            (6, "end", "g", 1),
        ],
    )


def test_long_line_takes_linear_time_without_whole_stage_codegen(spark):
    line = "".join(random.Random(4).choices(string.ascii_letters, k=1_000_000))
    timeout_timer = threading.Timer(120, spark.sparkContext.cancelAllJobs)
    timeout_timer.start()
    try:
        with session_settings(spark, {"spark.sql.codegen.wholeStage": "false"}):
            assert_rows_equal(
                deduplicate_lines(table(spark, [(1, line), (2, line)])),
                [(1, line, 0), (2, "", 1)],
            )
    finally:
        timeout_timer.cancel()


def test_sort_keys_do_not_hash_document_text(spark, capsys):
    result = deduplicate_lines(
        table(spark, [(1, "a\nb", "x")], "doc_id long, text string, document string")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result.explain()
        assert_rows_equal(result, [(1, "a\nb", "x", 0)])
    sort_nodes = [
        node for node in capsys.readouterr().out.splitlines() if "Sort [" in node
    ]
    assert sort_nodes and not any("xxhash64" in node for node in sort_nodes)


def test_chunking_lines_preserves_band_keys(spark, monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdeö漢😀", k=length)) for length in range(1, 150)]
    lines = line_dedup._distinct_lines(table(spark, enumerate(texts)))
    expected = (
        line_dedup._with_band_keys(lines, LineMatchConfig()).drop("node").collect()
    )
    monkeypatch.setattr(line_dedup, "_PIECE_SHINGLES", 64)
    assert sorted(
        line_dedup._with_band_keys(lines, LineMatchConfig()).drop("node").collect()
    ) == sorted(expected)


def test_empty_table(spark):
    assert deduplicate_lines(table(spark, [])).collect() == []


def test_uses_fewest_bands_that_meet_target_recall():
    assert (
        1 - (1 - 0.8**4) ** LineMatchConfig().bands
        >= 0.99
        > 1 - (1 - 0.8**4) ** (LineMatchConfig().bands - 1)
    )
    assert LineMatchConfig(percent=100).bands == 1
