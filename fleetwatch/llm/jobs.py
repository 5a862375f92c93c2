"""Complete text-preparation jobs over a folder of tables, each ``(spark, root) -> DataFrame``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.benchmark_leaks import with_leaks
from fleetwatch.llm.hard_negatives import hard_negatives
from fleetwatch.llm.interleaving import interleaved
from fleetwatch.llm.language_tags import train_languages, with_language
from fleetwatch.llm.minhash_groups import near_duplicates
from fleetwatch.llm.mixing import mixed, word_count
from fleetwatch.llm.page_text import main_text
from fleetwatch.llm.shingle_join import similar_documents
from fleetwatch.llm.term_fingerprints import fingerprints_with_edits
from fleetwatch.llm.token_alignment import alignment
from fleetwatch.llm.toxicity import train_on_labels, with_toxicity
from fleetwatch.llm.url_rules import judged_urls
from fleetwatch.plans.common import load

#: Host, path and verdict of each URL rule.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, and how far it moves when half of the text is replaced."""
    return fingerprints_with_edits(load(spark, root, "documents"))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by 85 % of their four-word shingles."""
    return similar_documents(load(spark, root, "documents"), width=4, percent=85)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    docs = load(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mixed(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "shard_words")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of each document in 40 shards that hold the same mixture of sources."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = load(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(raw) + 16).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return interleaved(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of documents that are not held out."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    model = train_on_labels(docs.where(~held_out()), load(spark, root, "labels").where(~held_out()))
    return with_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item found in a document, with its place and similarity."""
    found = with_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"), ["doc_id"])
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Main language of each document, learned from the documents that are not held out."""
    docs = load(spark, root, "documents").select("doc_id", "text", "lang")
    return with_language(docs, train_languages(docs.where(~held_out())), ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the URL rules on each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judged_urls(load(spark, root, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    return main_text(load(spark, root, "pages"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, with the one of each group to keep."""
    return near_duplicates(load(spark, root, "documents"), width=4, percent=80)


def align_tokenizers(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model cover each document.

    ``tokenizers`` is the folder with both files on every machine, by default
    the one that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment(load(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                     os.path.join(folder, "piece_bpe_32k.model"))


def mine_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for one anchor in 50 embeddings; one label in seven is shifted, as noisy labels would be."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = load(spark, root, "embeddings").select("vec_id", noisy.alias("label"), "embedding")
    return hard_negatives(vectors, anchor=F.col("vec_id") % 50 == 0)
