import random
from collections import Counter
from collections.abc import Sequence

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    create_docs_with_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    replace_word,
)
from tests.support import collect_multiset
from tillhouse.llm.line_dedup import find_duplicate_lines, remove_lines


def edit_distance(left: Sequence[str], right: Sequence[str]) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_duplicate_lines(
    texts: list[str], max_edits: int, min_words: int
) -> set[tuple]:
    """Return each duplicate line's position, minimum edit distance, and earliest match at that distance."""
    lines = [
        (
            (doc_id, line_index),
            line.split() if len(line.split()) >= min_words else " ".join(line.split()),
        )
        for doc_id, text in enumerate(texts)
        for line_index, line in enumerate(text.split("\n"))
        if line.split()
    ]
    duplicates = set()
    for i, (position, tokens) in enumerate(lines):
        matches = [
            (distance, earlier_position)
            for earlier_position, earlier_tokens in lines[:i]
            if type(tokens) is type(earlier_tokens)
            and (distance := edit_distance(tokens, earlier_tokens)) <= max_edits
        ]
        duplicates |= (
            {(*position, min(matches)[0], *min(matches)[1])} if matches else set()
        )
    return duplicates


@pytest.mark.parametrize(("max_edits", "min_words"), [(1, 2), (1, 7), (0, 7)])
def test_duplicate_lines_match_brute_force(strained_spark, max_edits, min_words):
    rng = random.Random(min_words)
    # A vocabulary of two or three words produces near duplicates with every kind of edit.
    lines = [
        " ".join(rng.choices("abc"[: rng.randint(2, 3)], k=rng.randint(0, 10)))
        for _ in range(260)
    ]
    base_words = generate_text(33, 1).split()
    lines += [
        " ".join(
            base_words[:edit_index] + replacement + base_words[edit_index + 1 : stop]
        )
        for edit_index in (0, 7, 15, 16, 30)
        for replacement in ([], ["x"])
        for stop in (32, 33)
    ]
    lines += [
        "".join(rng.choices("ab漢😀"[: rng.randint(2, 4)], k=rng.randint(1, 9)))
        for _ in range(120)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    duplicates_df = find_duplicate_lines(
        create_docs_with_ids(strained_spark, texts), max_edits, min_words
    ).drop("text_hash")
    assert collect_multiset(duplicates_df) == Counter(
        brute_force_duplicate_lines(texts, max_edits, min_words)
    )


def test_keeps_first_occurrence_and_leaves_edge_case_rows_unchanged(spark):
    line = generate_text(12, 1)
    long_line = generate_text(30_000, 2)
    rows = [
        (
            2,
            f"{replace_word(line, 3, 'x')}\n\nshort one\n\n {line.replace(' ', '  ')}\r",
        ),
        (1, f"{line}\nshort two\nshort two\n"),
        (3, long_line),
        (4, replace_word(long_line, 20_000, "x")),
        (5, "\n".join(["again"] * 20_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    deduplicated_df = remove_lines(docs, find_duplicate_lines(docs))
    expected = [
        (2, "\nshort one\n", 2),
        (1, f"{line}\nshort two\n", 1),
        (3, long_line, 0),
        (4, "", 1),
        (5, "again", 19_999),
    ]
    assert collect_multiset(
        deduplicated_df.select("doc_id", "text", "n_removed")
    ) == Counter(expected + [(*row, 0) for row in make_edge_case_rows()])
    assert_columns_preserved(deduplicated_df, replaced=["n_removed"])


def test_short_lines_and_scripts_without_spaces_match_by_character(spark):
    sentence = "今天的天气非常好我们一起去公园散步吧" * 40
    near_duplicate = sentence[:300] + sentence[301:]
    texts = [
        f"© 2023 Example Ltd\n{sentence}",
        f"© 2024 Example Ltd\n© 2023 Other Ltd\n{near_duplicate}",
    ]
    docs = create_docs_with_ids(spark, texts)
    assert set(collect_multiset(remove_lines(docs, find_duplicate_lines(docs)))) == {
        (0, texts[0], 0),
        (1, "© 2023 Other Ltd", 2),
    }


def test_rejects_max_edits_above_one(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        find_duplicate_lines(create_docs_with_ids(spark, []), max_edits=2)
