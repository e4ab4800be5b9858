from __future__ import annotations

from collections import Counter
from random import Random

from tests.llm.brute_force import split_words
from tests.llm.made_up import edge_case_rows, random_paragraph, with_conflicting_columns
from tests.support.tables import row_multiset, read_rows
from tillroll.llm.quality_rules import clean_lines
from tillroll.llm.queries import line_quality

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_brute_force(docs):
    rng = Random(5)
    fragments = [
        "a",
        "b",
        "a b a b",
        "#",
        "<é>",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\U0001f600",
        " ",
    ]
    rows = [
        (i, " ".join(rng.choices(fragments, k=i))) for i in range(150)
    ] + edge_case_rows()
    rows += [
        (200, "a " * 8),
        (201, "a " * 9),
        (202, "a " * 50_000),
        (203, "x\n \nx\n \nx \nx"),
    ]
    result = clean_lines(
        with_conflicting_columns(docs(rows), "lines", "kept", "n_words")
    )
    assert row_multiset(result, *METRIC_COLUMNS) == Counter(
        expected_metrics(*row) for row in rows
    )
    assert result.where(
        "base_failed AND kept OR kept IS NULL OR text IS NULL"
    ).isEmpty()


def test_each_rule_removes_matching_lines(docs):
    rng = Random(6)
    valid_lines = [
        random_paragraph(rng, 60),
        "",
        'She said: "Fine!"\r',
        random_paragraph(rng, 40) + " and then it was cut",
    ]
    # Synthetic lines that violate each rule.
    navigation = ["Home | Shop | About us.", "Read more..."]
    boilerplate = ["This site uses cookies.", valid_lines[2]]
    punctuation = ["no end in sight", "BUY!! NOW!! CHEAP!!", "a### b### c$$$."]
    (row,) = clean_lines(
        docs([(1, "\n".join(navigation + valid_lines + boilerplate + punctuation))])
    ).collect()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 2, 3)
    assert row.lost_chars == len("".join(navigation + boilerplate + punctuation))
    assert (row.kept, row.text) == (True, "\n".join(valid_lines))


def test_document_is_rejected_when_more_than_half_is_removed(docs):
    valid_line = random_paragraph(Random(7), 30)
    rows = [
        (extra_chars, f"{valid_line}\n{'x' * (len(valid_line) + extra_chars)}")
        for extra_chars in (1, 2)
    ]
    actual = row_multiset(clean_lines(docs(rows)), "doc_id", "base_failed", "kept")
    assert actual == Counter([(1, False, True), (2, False, False)])


def test_empty_input_returns_no_rows(docs):
    assert clean_lines(docs([])).collect() == []


def test_line_quality_agrees_with_labels(spark, shared_data):
    data_dir = shared_data / "sf0.01"
    result = line_quality(spark, str(data_dir)).collect()
    assert Counter(row[:7] for row in result) == Counter(
        expected_metrics(row["doc_id"], row["text"])
        for row in read_rows(data_dir, "documents")
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    matches = [
        row.kept == labels[row.doc_id]
        for row in result
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches)
