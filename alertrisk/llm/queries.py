"""Queries that run each operator on a full corpus table, replacing long outputs with hashes.

Where a result can be expressed in SQL, the equivalent DuckDB query is defined next to it. The SQL expects
views with the same names as the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertrisk.llm import bpe, packing, quality
from alertrisk.llm.documents import read_table, whole_text
from alertrisk.llm.exact_dedup import find_exact_duplicates
from alertrisk.llm.fill_in_middle import fill_in_middle, restore_original_text
from alertrisk.llm.fingerprints import fingerprint, fit_lexicon
from alertrisk.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from alertrisk.llm.line_dedup import remove_repeated_lines
from alertrisk.llm.secret_scan import BASE_RULES, scan_secrets
from alertrisk.llm.spelling_variants import group_variants, extract_word_occurrences
from alertrisk.llm.substring_dedup import remove_repeats
from alertrisk.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from alertrisk.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from alertrisk.llm.vocabulary import Vocabulary, get_tokenizer_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
# Holdout splits for evaluation: 20% of the documents for toxicity and 25% for quality.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"
QUALITY_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 = 2"
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a hash of those spans, and the spans for all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
            ",",
        )

    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(_texts(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_tiktoken(
        get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return bpe.encode_and_decode(_texts(spark, data_dir), vocabulary).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line; return each document's text and removed lines."""
    deduped_df = remove_repeated_lines(_texts(spark, data_dir))
    return deduped_df.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "text",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's I-Match hashes, based on the corpus-wide lexicon, and a hash of its exact text."""
    docs = _texts(spark, data_dir)
    return (
        fingerprint(docs, fit_lexicon(docs))
        .withColumn("text_hash", F.xxhash64(whole_text()))
        .drop("text")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the ``documents`` and ``labels`` tables, excluding holdout labels."""
    return fit_toxicity(
        _texts(spark, data_dir),
        read_table(spark, data_dir, "labels").where(f"NOT {HOLDOUT_PREDICATE}"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity probability and predicted label."""
    scored_df = toxicity_model(spark, data_dir).score(_texts(spark, data_dir))
    return scored_df.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, suffix, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, suffix || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || suffix) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(suffix || prefix) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict.

    The result matches ``URL_VERDICTS_SQL`` as long as no page links to an alias.
    """
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    ).drop("url")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens and return the chunks with their token ids."""
    vocabulary = Vocabulary.from_tokenizers(
        get_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    )
    return packing.pack(docs, vocabulary, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's token range, token id checksum, sequence id and offset in that sequence."""
    return pack_for_training(_texts(spark, data_dir), tokenizer_dir).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document byte and span counts and a hash of the remainder."""
    removed_bytes_sql = (
        "aggregate(removed, 0L, (bytes, span) -> bytes + span.end - span.start)"
    )
    return remove_repeats(_texts(spark, data_dir)).selectExpr(
        "doc_id",
        f"length(kept) + {removed_bytes_sql} AS n_bytes",
        f"{removed_bytes_sql} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 4], ' ')
                                    FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.size + y.size - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct 5-word shingle count and the minimum id in its component (Jaccard >= 0.75)."""
    return find_near_duplicate_groups(_texts(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the minimum id with the same 5-word shingles and the match count at Jaccard >= 0.75."""
    return find_similar_pairs(_texts(spark, data_dir)).members


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intersection and union sizes for each pair of duplicate classes with Jaccard >= 0.75."""
    return find_similar_pairs(_texts(spark, data_dir)).pairs


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle (FIM) format, split points and transformed text."""
    return fill_in_middle(_texts(spark, data_dir)).drop("text")


INFILLING_ROUND_TRIP_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || substr(sha256(concat('1:', doc_id)), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || substr(whole, 1, a) AS p, '<M>' || substr(whole, a + 1, b - a) AS m,
           '<S>' || substr(whole, b + 1) AS s
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars, if(form = 'plain', NULL, b - a) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM format, split points, and hashes of its transformed and restored text."""
    docs = _texts(spark, data_dir).withColumn("n", F.length(whole_text()).cast("long"))
    return restore_original_text(fill_in_middle(docs)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        *(F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")),
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's frequency, neighbour count at edit distance 1, and much more frequent canonical spelling."""
    return group_variants(extract_word_occurrences(_texts(spark, data_dir)))


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on the ``documents`` and ``labels`` tables, excluding holdout labels."""
    train_labels = read_table(spark, data_dir, "labels").where(
        f"NOT {QUALITY_HOLDOUT_PREDICATE}"
    )
    return quality.fit_quality(_texts(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, probability of being high quality, predicted label and gain."""
    scored_df = quality_model(spark, data_dir).score(_texts(spark, data_dir))
    prediction_sql = f"int(score >= {quality.THRESHOLD}D) AS predicted"
    return scored_df.selectExpr(
        "doc_id",
        f"{QUALITY_HOLDOUT_PREDICATE} AS held_out",
        "score",
        prediction_sql,
        "gain",
    )
