"""The operators applied to a folder of tables, ``<folder>/<table>.parquet``.

Each function takes ``(spark, folder)``, works on every row and the whole text, and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propledger.llm import (decontamination, exact_dedup, html_text, language, line_dedup, mixing,
                            ngram_join, periodic_runs, quality, secrets, spelling_variants,
                            token_files, toxicity)
from propledger.operators.joins import broadcast_if_small, materialize
from propledger.session import scratch_dir

#: Texts scored at least this high count as toxic.
TOXIC = 0.3

#: A corpus keeps one of the documents that share this many per cent of their shingles, and
#: the words per shingle. :func:`similar_documents` has its own, stricter pair of limits.
CORPUS_SIMILAR, CORPUS_SHINGLE = 80, 5

#: Ends each document in the token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """A fixed quarter of the documents, which nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def tokenizer_file() -> str:
    """The word-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from its text, its source and the source's language section."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality.judge_quality(
        docs, labels, F.col("source"), F.col("lang"), keep=["doc_id", "source", "lang"]).select(
        "doc_id", "text_quality", "site_quality", "quality",
        (F.col("quality") >= quality.LEAST_QUALITY).alias("kept"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a benchmark passage, and the items concerned."""
    found = decontamination.find_benchmark_text(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, by profiles of the documents not held out."""
    docs = _table(spark, folder, "documents")
    profiles = language.learn_profiles(docs.where(~_held_out()))
    return (language.identify_language(docs, profiles, keep=["doc_id"])
            .select("doc_id", _held_out().alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labels not held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(~_held_out()))
    return (toxicity.score_toxicity(docs, model, keep=["doc_id"])
            .select("doc_id", _held_out().alias("held_out"), "score",
                    (F.col("score") >= TOXIC).cast("int").alias("predicted")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return ngram_join.similar_components(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, by its source's target."""
    return mixing.mixing_table(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def _token_table(spark: SparkSession, docs: DataFrame) -> DataFrame:
    files = scratch_dir(spark, "token-files")
    token_files.write_token_files(docs, files, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in token files, read back from them."""
    return _token_table(spark, _table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each page."""
    pages = _table(spark, folder, "pages")
    return html_text.extract_main_text(pages, keep=["page_id", "url"]).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by known form, and where all of them are."""
    kinds = list(secrets.KNOWN_FORMS)
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"].isin(kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        found = F.filter("secrets", lambda s: s["kind"] == kind)
        return F.size(found).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in kinds],
                        F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which one of its group of equal texts stays."""
    return exact_dedup.deduplicate(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many documents share them, and what stays."""
    docs = _table(spark, folder, "documents")
    index = line_dedup.add_documents(line_dedup.empty_index(spark), docs)
    return line_dedup.drop_repeated_lines(docs, index, keep=["doc_id"]).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_patterns(docs: DataFrame) -> DataFrame:
    """Runs of repeating words in each document: the longest, and digests of all and the rest.

    Unlike the other functions here it takes the documents themselves.
    """
    found = periodic_runs.collapse_runs(docs, keep=["doc_id"])
    # The greatest length; of these the smallest start, then period.
    top = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(
        ",", *[r[c].cast("string") for c in ("start", "length", "period")])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    length, period = F.col("__top.length"), -F.col("__top.period")
    return found.withColumn("__top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("__top.start")).alias("start"),
        length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))


def word_variants(docs: DataFrame) -> DataFrame:
    """Words of the documents with their spelling variants; takes the documents themselves."""
    return spelling_variants.group_variants(spelling_variants.count_words(docs)).select(
        "word", "form", "root", "n", "n_near", "form_n")


# ---- stages of a corpus build: (spark, docs, folder) -> docs -----------------------------

def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with each whole row in ``__row``, safe from columns that operators add."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row"),
                       "doc_id", "text", "lang", "source")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality model. Repeated rows pass or go together."""
    judged = quality.judge_quality(_packed(docs), _table(spark, folder, "labels"), F.col("source"),
                                   F.col("lang"), keep=["__row", "source", "lang"])
    return judged.where(F.col("quality") >= quality.LEAST_QUALITY).select("__row.*")


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    groups = ngram_join.similar_components(docs, length=CORPUS_SHINGLE, similar=CORPUS_SIMILAR)
    extra = materialize(groups.where(F.col("doc_id") != F.col("component_id"))
                              .select(F.col("doc_id").alias("__extra")), "similar-extra")
    return docs.join(broadcast_if_small(extra), F.col("doc_id") == F.col("__extra"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = decontamination.find_benchmark_text(
        _packed(docs), _table(spark, folder, "benchmark"), keep=["__row"])
    return found.where(F.col("n_hit") == 0).select("__row.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix; one that is taken several times is that many rows."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents to token files and return what these hold of each."""
    return _token_table(spark, docs)
