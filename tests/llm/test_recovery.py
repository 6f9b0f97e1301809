"""Test that operators that shuffle return the same results when shuffle output is lost mid-run."""

import random
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from alertrisk.llm.exact_dedup import find_exact_duplicates
from alertrisk.llm.fill_in_middle import fill_in_middle
from alertrisk.llm.jaccard_join import find_near_duplicate_groups
from alertrisk.llm.line_dedup import remove_repeated_lines
from alertrisk.llm.quality import fit_quality
from alertrisk.llm.spelling_variants import group_variants, extract_word_occurrences
from alertrisk.llm.substring_dedup import remove_repeats
from alertrisk.session import run_concurrently
from tests.llm.corpus import (
    to_multiset,
    prose,
    create_documents_df,
    replace_random_words,
)


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by unregistering one map output from every new shuffle."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = jvm_context.env().mapOutputTracker()
    shuffle_server_id = jvm_context.env().blockManager().shuffleServerId()
    lost_shuffle_ids = set()
    stop_event = threading.Event()

    def drop_map_outputs():
        baseline_shuffle_id = jvm_context.newShuffleId()
        while not stop_event.wait(0.05):
            registered_ids = {
                int(raw_id)
                for raw_id in tracker.shuffleStatuses().keys().mkString(" ").split()
            }
            for shuffle_id in sorted(
                candidate_id
                for candidate_id in registered_ids - lost_shuffle_ids
                if candidate_id > baseline_shuffle_id
            ):
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and 0
                    < len(status.get().mapStatuses())
                    == status.get().numAvailableMapOutputs()
                ):
                    status.get().removeMapOutput(0, shuffle_server_id)
                    lost_shuffle_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
            future.result()


def test_dedup_operators_recover_from_shuffle_output_loss(spark):
    rng = random.Random(23)
    originals = ["\n".join(prose(rng, 20) for _ in range(6)) for _ in range(25)]
    texts = [
        replace_random_words(rng, rng.choice(originals), rng.randrange(3))
        for _ in range(300)
    ]
    docs_df = (
        create_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", "text")
        .repartition(4, "doc_id")
    )
    jobs = [
        lambda: to_multiset(find_exact_duplicates(docs_df)),
        lambda: to_multiset(remove_repeated_lines(docs_df)),
        lambda: to_multiset(
            remove_repeats(docs_df).selectExpr("doc_id", "sha2(kept, 256)")
        ),
        lambda: to_multiset(find_near_duplicate_groups(docs_df)),
    ]
    expected = run_concurrently(spark, jobs)
    with losing_shuffle_output(spark) as lost_shuffle_ids:
        actual = run_concurrently(spark, jobs)
    assert len(lost_shuffle_ids) > 20 and actual == expected


def test_infilling_spelling_and_quality_operators_recover_from_shuffle_output_loss(
    spark,
):
    rng = random.Random(27)
    texts = [
        prose(rng, 80).upper() if i % 3 == 0 else prose(rng, 80) for i in range(120)
    ]
    docs_df = (
        create_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", "text")
        .repartition(4, "doc_id")
    )
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 3 > 0) AS quality")
    jobs = [
        lambda: to_multiset(fill_in_middle(docs_df)),
        lambda: to_multiset(group_variants(extract_word_occurrences(docs_df))),
        lambda: to_multiset(fit_quality(docs_df, labels_df).score(docs_df)),
    ]
    expected = run_concurrently(spark, jobs)
    with losing_shuffle_output(spark) as lost_shuffle_ids:
        actual = run_concurrently(spark, jobs)
    assert len(lost_shuffle_ids) > 5 and actual == expected
