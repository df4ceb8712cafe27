"""Tests for the corpus job CLI. All texts and chat turns are synthetic."""

import inspect

import pytest

from tenurescope.llm.__main__ import JOBS, main
from tests.llm.corpora import documents, write_corpus
from tests.support import collect_sorted_rows

TEXTS = [(1, "a b c d"), (2, "x a b c"), (3, "d c b a")]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")]
    turns_df = documents(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    turns_df.write.parquet(f"{corpus_dir}/conversations.parquet")
    return write_corpus(
        spark, corpus_dir, documents=TEXTS, benchmark=[(1, "X, a, b, z")]
    )


@pytest.mark.parametrize("name", JOBS)
def test_help_shows_job_docstring(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert inspect.getdoc(JOBS[name]).split()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        ("trimmed_documents", ["--window", "3"], ["a b c d", "d c b a", "x "]),
        (
            "distinct_documents",
            ["--minhash", '{"shingle_words": 1}'],
            ["a b c d", "x a b c"],
        ),
        ("decontaminated_documents", ["--window", "3"], ["a b c d", "d c b a"]),
        (
            "chat_examples",
            ["--template", '{"role_end": ": "}'],
            ["<s>user: Hi</s><s>assistant: Yes</s>"],
        ),
    ],
)
def test_job_output_respects_cli_options(spark, corpus, target, job, options, expected):
    main([job, corpus, *options, "--output", target])
    assert [
        text
        for (text,) in collect_sorted_rows(spark.read.parquet(target).select("text"))
    ] == expected
