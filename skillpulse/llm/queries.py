"""The corpus jobs over the stored tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillpulse.llm.decontamination import leaked_items
from skillpulse.llm.near_duplicates import near_duplicate_groups
from skillpulse.llm.personal_data import personal_data_report
from skillpulse.llm.quality_rules import judge_by_rules, learn_decision_list
from skillpulse.llm.secret_scan import secret_report
from skillpulse.llm.sentence_pieces import decode_pieces, encode_pieces
from skillpulse.llm.sharding import with_slots, write_shards
from skillpulse.llm.storage import use_small_batches
from skillpulse.llm.token_alignment import align_tokens
from skillpulse.llm.token_files import build_index, find_documents, read_token_ids, shard_starts, write_token_files
from skillpulse.llm.vector_search import top_matches
from skillpulse.llm.warc import normalize_archives, read_archives, write_archives
from skillpulse.llm.whitening import whitened_components
from skillpulse.sources.tables import read_table


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One of the corpus tables, with the session set up for jobs on long texts."""
    use_small_batches(spark)
    return read_table(spark, sf_dir, name)


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of each document's SentencePiece ids and of the text they decode to."""
    documents = corpus_table(spark, sf_dir, "documents").select("doc_id", encode_pieces(F.col("text")).alias("ids"))
    return documents.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_pieces(F.col("ids")), 256).alias("decoded_sha256"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document, with those that look live rather than copied from an example."""
    return secret_report(corpus_table(spark, sf_dir, "documents"))


def personal_data_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document, found by patterns and by a classifier trained on labeler votes."""
    return personal_data_report(corpus_table(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates and whether it is the one to keep."""
    groups = near_duplicate_groups(corpus_table(spark, sf_dir, "documents"), "doc_id", "text")
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"), F.coalesce(F.col("doc_id") == F.col("component"), F.lit(True)).alias("kept"))


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of the documents that reviewers labelled as good and harmless."""
    return corpus_table(spark, sf_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written into 16 shards in random order, and each one's place there."""
    shards = write_shards(corpus_table(spark, sf_dir, "documents"), 16)
    text = F.coalesce("text", F.lit(""))
    digests = shards.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), "_shard", "_block", "_place")
    return with_slots(digests, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("_shard").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_matches(corpus_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written to web archives, made seekable, and read back record by record."""
    return read_archives(normalize_archives(write_archives(corpus_table(spark, sf_dir, "pages"))))


def token_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' token ids written to binary files, then found by key and read back."""
    entries = write_token_files(corpus_table(spark, sf_dir, "documents"), "doc_id", "text")
    documents = read_token_ids(find_documents(build_index(entries), entries.select("key", "copy")))
    # Digests come before the join, so that ids are not shuffled.
    digests = documents.select("key", "shard", "offset", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return digests.join(F.broadcast(shard_starts(entries)), "shard").select(
        F.col("key").alias("doc_id"), (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    documents = corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    benchmark = corpus_table(spark, sf_dir, "benchmark").select("item_id", "text")
    return documents.select("doc_id", leaked_items(documents, "text", benchmark).alias("items")).select("doc_id", F.explode("items").alias("item_id"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding."""
    return whitened_components(corpus_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in each document."""
    def digest(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    found = align_tokens(corpus_table(spark, sf_dir, "documents"), "doc_id", "text", report=digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("aligned").alias("groups_sha256"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's statistics, and whether fixed and learned rules keep it."""
    documents = corpus_table(spark, sf_dir, "documents")
    # A document is bad if reviewers found it poor or toxic, and good only if neither.
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), True).when((F.col("quality") == 1) & (F.col("toxic") == 0), False)
    rules = learn_decision_list(documents, corpus_table(spark, sf_dir, "labels").select("doc_id", bad.alias("bad")), "doc_id", "text")
    return judge_by_rules(documents, rules, "doc_id", "text")
