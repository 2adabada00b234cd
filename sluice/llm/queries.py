"""The operators of this package applied to whole tables of a data folder.

Every function takes ``(spark, data_dir)``; the folder holds one
``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.decontamination import mark_contamination
from sluice.llm.importance_resampling import importance_sample
from sluice.llm.language_id import identify_languages, learn_languages
from sluice.llm.mixing import mix_sources
from sluice.llm.near_duplicates import near_duplicate_groups
from sluice.llm.page_text import extract_main_text
from sluice.llm.personal_data import mark_personal_data
from sluice.llm.token_alignment import align_tokens, score_links
from sluice.llm.toxicity import learn_toxicity, toxicity_scores
from sluice.llm.vector_search import scaled_vectors, top_inner_products
from sluice.llm.whitening import fixed_point, whiten
from sluice.llm.word_bpe import encode_words


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), width=3, percent=90)


def _fold(folds: int):
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside fold 0 of 5."""
    docs = _table(spark, data_dir, "documents")
    machine = learn_toxicity(docs, _table(spark, data_dir, "labels").filter(_fold(5) != 0))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return toxicity_scores(docs.select("doc_id", "text", held_out), machine)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with target weights by source takes."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents outside fold 1 of 3."""
    docs = _table(spark, data_dir, "documents")
    network = learn_languages(docs.filter(_fold(3) != 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out")
    return identify_languages(docs.select("doc_id", "text", held_out), network)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items."""
    marked = mark_contamination(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                _table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "items", "spans")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return mark_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four fifths of the documents, drawn by their likeness to documents labelled as good."""
    docs = _table(spark, data_dir, "documents")
    good = _table(spark, data_dir, "labels").filter("quality = 1").hint("shuffle_hash")  # no sorting of whole texts
    return importance_sample(docs, docs.select("doc_id", "text").join(good, "doc_id", "left_semi"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = scaled_vectors(_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5).select(
        "query_id", "rank", "vec_id", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def word_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Checksums of every document's token ids and of what they decode to; ``tokenizers`` defaults to TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    ids = encode_words(_table(spark, data_dir, "documents").select("doc_id", "text"), f"{folder}/word_bpe_49k.json", decode=True)
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(_table(spark, data_dir, "documents").select("doc_id", "text"), f"{folder}/byte_bpe_50k.json",
                           f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    scored = score_links(aligned.select(*(digest if c == "groups" else c for c in aligned.columns)))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the eight leading components, scaled to equal variance.

    ``deviation`` is null where it exceeds a long; ``exact_deviation`` has it in any case.
    """
    rows = whiten(fixed_point(_table(spark, data_dir, "embeddings")), most=8)
    return rows.select("vec_id", "component", "n", F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
                       "explained", "identity_error", F.col("deviation").alias("exact_deviation"))
