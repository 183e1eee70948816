"""Queries that run each operator with production settings on the full ``documents`` table in a Parquet directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelmill.llm.documents import in_fold, read_documents
from panelmill.llm.exact_dedup import exact_duplicates
from panelmill.llm.jaccard import near_duplicate_classes
from panelmill.llm.license_templates import BASE_PHRASES, DEFAULT_TEMPLATES
from panelmill.llm.licenses import scan_licenses
from panelmill.llm.line_dedup import dedup_lines
from panelmill.llm.lm_scoring import score_texts
from panelmill.llm.mixing import MixConfig, audit_mix
from panelmill.llm.packing import PackingConfig, pack_documents
from panelmill.llm.quality import BASE_RULES, evaluate_quality
from panelmill.llm.text import lower_ascii
from panelmill.llm.token_counts import count_tokens
from panelmill.llm.tokenization import default_tokenizer_path
from panelmill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from panelmill.sources.inputs import read_input

MIX_CONFIG = MixConfig(weights=(3, 1, 2), scale=1.5, max_epochs=2)
PACKING_CONFIG = PackingConfig(window=2048, end_id=1)
TOXICITY_THRESHOLD = 0.7
LINE_WORD_EDITS = 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document in a mix of 1.5 times the corpus size, capped at two epochs."""
    return audit_mix(read_documents(spark, data_dir), MIX_CONFIG)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, whether it is too short or repetitive, and the results of all rules."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, base_failed, "kept", failed_rules
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than a training sequence."""
    counts = count_tokens(read_documents(spark, data_dir), default_tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > PACKING_CONFIG.window)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one character or word edit of an earlier line, and count the removals per document."""
    deduplicated = dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text"),
        max_word_edits=LINE_WORD_EDITS,
    )
    return deduplicated.select(
        "doc_id", F.size("removed_lines").cast("long").alias("n_removed_lines"), "text"
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = pack_documents(
        read_documents(spark, data_dir), default_tokenizer_path(), PACKING_CONFIG
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under language models trained on six of seven folds."""
    return score_texts(read_documents(spark, data_dir), held_out=in_fold(7, 2))


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the classifier on ``docs``, holding out a third of the ids. The other labels supply examples and prior."""
    train_labels = read_input(spark, data_dir, "labels").filter(~in_fold(3, 1))
    prior = train_labels.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    return fit_toxicity(
        docs.filter(~in_fold(3, 1)), train_labels.filter("toxic = 1"), prior
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    scores = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", in_fold(3, 1).alias("held_out"), "score", predicted)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of the four common licences in each document and list the labels of all matched templates."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    base_template_ids = [DEFAULT_TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(base_template_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("spans").alias("labels"),
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0)).alias("score"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate texts, ignoring ASCII case, and keep the largest id in each group."""
    return exact_duplicates(
        read_documents(spark, data_dir), normalise=lower_ascii, keep="largest"
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return near_duplicate_classes(read_documents(spark, data_dir))
