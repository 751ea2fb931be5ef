"""The corpus jobs over a folder of tables: each reads its whole table and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seedbank.llm.conversation_tree import conversation_tree, ordered_turns, share_beginnings
from seedbank.llm.decontamination import find_contamination
from seedbank.llm.licences import find_licences, fit_licence_model
from seedbank.llm.packing import pack_documents
from seedbank.llm.page_text import extract_page_text
from seedbank.llm.personal_data import KINDS, find_personal_data, fit_skip_chain
from seedbank.llm.quality_classifier import fit_quality_model, held_out, score_quality
from seedbank.llm.quality_rules import quality_verdicts
from seedbank.llm.repeated_passages import remove_repeated_passages
from seedbank.llm.simhash import near_duplicates
from seedbank.llm.source_divergence import source_divergence
from seedbank.llm.tokenfiles import read_token_files, write_token_files
from seedbank.llm.url_filters import SiteRule, judge_urls
from seedbank.storage import scratch_path

# Which parts of which sites a crawl keeps.
SITE_RULES = [
    SiteRule("allow", "org"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
]


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: where each piece lies, and its ids' checksum."""
    pieces = pack_documents(_table(spark, source, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_file_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Writes all documents' tokens to token files and reads them back: place, length and checksum of each."""
    path = scratch_path(spark, "token_files")
    write_token_files(_table(spark, source, "documents"), path, default_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and from how many items."""
    found = find_contamination(_table(spark, source, "documents"), _table(spark, source, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints at most 4 bits apart."""
    groups = near_duplicates(_table(spark, source, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality counts of every document, and whether the rules on it and on its source keep it."""
    return quality_verdicts(_table(spark, source, "documents"))


def passages_removed(spark: SparkSession, source: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document holds."""
    kept = remove_repeated_passages(_table(spark, source, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """A quality score for every document, by a model that never saw the held-out fifth."""
    docs = _table(spark, source, "documents")
    scores = score_quality(docs, fit_quality_model(docs, _table(spark, source, "labels")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_page_text(_table(spark, source, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def licence_notices(spark: SparkSession, source: str) -> DataFrame:
    """The licence families that each document names, and how many notices it holds."""
    docs = _table(spark, source, "documents")
    found = find_licences(docs, fit_licence_model(docs))
    return found.select("doc_id", F.array_join("families", ",").alias("families"), F.size("notices").cast("long").alias("n_notices"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Where personal data stands in every document: counts and digest of the patterns' spans, and all spans."""
    docs = _table(spark, source, "documents")
    found = find_personal_data(docs, fit_skip_chain(docs))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    by_pattern = F.filter("spans", lambda s: s.by_pattern)
    counts = [F.size(F.filter(by_pattern, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether to keep each page by its URL: by the site rules, and by what they teach about other sites."""
    return judge_urls(_table(spark, source, "pages"), SITE_RULES)


def conversation_beginnings(spark: SparkSession, source: str) -> DataFrame:
    """The tree of beginnings that conversations share, once each is continued from its group's stored one."""
    return conversation_tree(*share_beginnings(ordered_turns(_table(spark, source, "conversations"))))


def source_word_use(spark: SparkSession, source: str) -> DataFrame:
    """How far each source's word use lies from the other sources of its language, and by which terms."""
    return source_divergence(_table(spark, source, "documents"))
