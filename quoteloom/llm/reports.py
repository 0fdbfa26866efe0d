"""Reports that run each operator with its production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    floor,
    length,
    lit,
    log2,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from quoteloom.llm import byte_bpe, mixing, packing, simhash, warc
from quoteloom.llm.conversation_trie import ConversationTrie
from quoteloom.llm.corpus import read_corpus_table, text_or_empty
from quoteloom.llm.embedding_dedup import (
    RandomProjectionSearch,
    find_near_duplicate_vectors,
)
from quoteloom.llm.exact_dedup import DigestIndex
from quoteloom.llm.id_digests import hash_id_lists
from quoteloom.llm.labelled import in_fold
from quoteloom.llm.periodic_runs import RunRule, find_runs
from quoteloom.llm.quality import QualityClassifier
from quoteloom.llm.shared_passages import remove_shared_passages
from quoteloom.llm.substring_dedup import remove_duplicate_substrings
from quoteloom.llm.toxicity import ToxicityScorer
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import repartition_for_parsing

# Classifiers predict label 1 for scores at or above this threshold.
SCORE_THRESHOLD = 0.3

# The number of folds, and the index of the fold held out from training.
QUALITY_FOLD = (5, 0)
TOXICITY_FOLD = (4, 2)

SIMHASH_SETTINGS = {"max_distance": 2, "shingle_words": 3, "seed": 42}
MIX_SETTINGS = {"weights": (5, 2, 1), "budget_ratio": 1.5, "max_epochs": 2}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document with a factorisation machine."""
    scores = fit_quality_classifier(spark, data_dir).score(
        _read_documents(spark, data_dir)
    )
    return _select_predictions(scores, in_fold(*QUALITY_FOLD))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after normalising its spelling, and list the matched terms."""
    docs = _read_documents(spark, data_dir)
    scorer = ToxicityScorer.fit(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return _select_predictions(scorer.score(docs), in_fold(*TOXICITY_FOLD), "terms")


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case.

    Digests are written to ``digest_index`` and compared with those stored by earlier runs.
    Rerunning with the same documents is treated as a retry and returns the same result.
    """
    index = DigestIndex(
        spark, f"{output_dir or create_scratch_folder(spark)}/digest_index"
    )
    dedup_results = index.add(read_corpus_table(spark, data_dir, "documents"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, at a Hamming distance of at most 2."""
    groups = simhash.find_near_duplicates(
        _read_documents(spark, data_dir), **SIMHASH_SETTINGS
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint_hex, "component_id", "kept")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate group, at a cosine similarity of 0.95 or more."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, RandomProjectionSearch(threshold=0.95))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all 100-byte substrings that occur earlier."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def borrowed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all 13-word passages found in earlier documents."""
    deduplicated = remove_shared_passages(
        _read_documents(spark, data_dir), min_words=13
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def repetitive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's runs of four or more periods, including the most repeated run."""
    return summarize_runs(_read_documents(spark, data_dir))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node of the conversation prefix trie, with the savings from sharing its subtree."""
    return summarize_trie(read_corpus_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words taken from each document for a data mix of 1.5 times the corpus size."""
    measured_docs, mix = plan_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix.decide(measured_docs)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, and digests of its token ids and decoded text."""
    return encode_and_hash(_read_documents(spark, data_dir)).drop("token_ids")


def packed_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write to ``packed`` and read them back.

    The first id after the vocabulary serves as both the end-of-document and the padding token.
    """
    path = f"{output_dir or create_scratch_folder(spark)}/packed"
    tokenizer = byte_bpe.Tokenizer.load()
    special_token_id = tokenizer.vocabulary_size
    packer = packing.Packer(
        sequence_length=2048, end_id=special_token_id, pad_id=special_token_id
    )
    packer.write_texts(_read_documents(spark, data_dir), tokenizer, path)
    return packing.read_sequences(spark, path)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``warc``, then read back each capture."""
    path = f"{output_dir or create_scratch_folder(spark)}/warc"
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), path, min_revisit_bytes=1000
    )
    captures = warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, path, payloads=False)),
        warc.get_metadata_field(warc.PAGE_ID_FIELD).cast("long").alias("page_id"),
        "response.record_type",
        "response.payload_bytes",
        "response.payload_digest",
    )
    return captures.selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train on ``labels.quality`` excluding the held-out fold, with the recorded length as metadata."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    length_bucket = floor(log2(coalesce("n_chars", length(text_or_empty())) + 1.0))
    docs = read_corpus_table(spark, data_dir, "documents")
    return QualityClassifier.fit(docs, labels, [length_bucket])


def plan_mix(docs: DataFrame) -> tuple[DataFrame, mixing.Mix]:
    """Return the documents measured by word count, and a data mix that favours plain prose."""
    measured_docs = mixing.measure_documents(
        docs, mixing.word_count(), mixing.prose_quality()
    )
    return measured_docs, mixing.Mix.of(measured_docs, **MIX_SETTINGS)


def encode_and_hash(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids`` using the default rank file."""
    return byte_bpe.round_trip(docs, byte_bpe.Tokenizer.load()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("token_ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, its run with the most periods, and two digests.

    Ties are broken by earliest start, then by shortest period. One digest covers all runs (one per
    line) and the other covers the collapsed text.
    """
    has_more_periods = "run.length * best.period > best.length * run.period"
    best_run = (
        f"reduce(runs, get(runs, 0), (best, run) -> if({has_more_periods}, run, best))"
    )
    run_lines = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || chr(10))"
    return (
        find_runs(docs, RunRule(min_words=6, min_repeats=4))
        .withColumn("best", expr(best_run))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "best.*",
            "1000 * best.length div best.period AS exponent_milli",
            f"sha2(array_join({run_lines}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def summarize_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the ``ConversationTrie`` nodes, each with a digest of the conversation ids ending there."""
    trie = ConversationTrie.of(turns, conversations)
    return (
        trie.nodes.join(hash_id_lists(trie.endings, "node", "conv_id"), "node", "left")
        .withColumn("ends_sha256", expr("coalesce(sha256, sha2('', 256))"))
        .selectExpr("conv_id", "* EXCEPT (conv_id, node, parent, sha256)")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", tasks_per_core=1
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(*held_out))
    return labels.select("doc_id", col(column).alias("label"))


def _select_predictions(
    scores: DataFrame, held_out: Column, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )


EXACT_DUPLICATES_SQL = """
    WITH digests AS (
        SELECT doc_id,
               sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
        FROM documents
    )
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = max(doc_id) OVER copies AS kept, text_sha256
    FROM digests
    WINDOW copies AS (PARTITION BY text_sha256)
"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha1(coalesce(html, '')) AS payload_digest,
               if(payload_bytes < 1000, page_id, max(page_id) OVER (PARTITION BY html)) AS holder
        FROM pages
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(holder = page_id, 'response', 'revisit') AS record_type,
           nullif(holder, page_id) AS refers_to
    FROM payloads
"""
