"""Test that operators overwrite input columns in place when they collide with output names, including on empty input."""

import pytest

from alertrisk.llm import bpe
from alertrisk.llm.fill_in_middle import fill_in_middle, restore_original_text
from alertrisk.llm.fingerprints import fingerprint, fit_lexicon
from alertrisk.llm.line_dedup import remove_repeated_lines
from alertrisk.llm.queries import MULTILINGUAL_RANKS, quality_model, toxicity_model
from alertrisk.llm.secret_scan import scan_secrets
from alertrisk.llm.substring_dedup import remove_repeats
from alertrisk.llm.vocabulary import Vocabulary, get_tokenizer_path
from alertrisk.session import run_concurrently
from tests.llm.corpus import to_multiset, create_documents_df


def there_and_back(spark, data_dir):
    vocabulary = Vocabulary.from_tiktoken(get_tokenizer_path(MULTILINGUAL_RANKS))
    return lambda df: bpe.decode(bpe.encode(df, vocabulary), vocabulary)


OPERATORS = {
    "secrets": lambda *_: scan_secrets,
    "tokens": there_and_back,
    "lines": lambda *_: remove_repeated_lines,
    "fingerprints": lambda *_: lambda df: fingerprint(df, fit_lexicon(df)),
    "toxicity": lambda *args: toxicity_model(*args).score,
    "substrings": lambda *_: remove_repeats,
    "infilling": lambda *_: lambda df: restore_original_text(fill_in_middle(df)),
    "quality": lambda *args: quality_model(*args).score,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_input_columns_that_collide_with_outputs(spark, tiny_dir, name):
    operator = OPERATORS[name](spark, tiny_dir)
    docs_df = create_documents_df(spark, [(1, "a line\n" * 70), (2, None), (None, "é")])
    expected_df = operator(docs_df)
    output_cols = expected_df.columns[len(docs_df.columns) :]
    colliding_df = docs_df.selectExpr(
        *(f"'stale' AS {col_name}" for col_name in output_cols), "*"
    )
    result_df, empty_df = run_concurrently(
        spark,
        [
            lambda: operator(colliding_df),
            lambda: operator(colliding_df.where("doc_id = 9")),
        ],
    )
    assert (
        output_cols
        and result_df.columns == colliding_df.columns
        and empty_df.dtypes == result_df.dtypes
        and empty_df.isEmpty()
    )
    assert to_multiset(result_df, "doc_id", *output_cols) == to_multiset(
        expected_df, "doc_id", *output_cols
    )
