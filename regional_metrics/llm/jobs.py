"""Entry points that apply the text operators to whole tables of a folder and return a DataFrame.

Each takes ``(spark, folder)``. Tokenizer files come from ``tokenizers``, a
folder that every worker can read; by default the one in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import benchmark_text, chat, exact_copies, fingerprints, language, near_copies, packing, personal_data, repeats, vector_codes

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Tokens of a training batch, padding included, where a token is a byte.
BATCH_TOKENS = 1 << 18


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 80 % of their four-word shingles, by group."""
    return near_copies.near_copies(_documents(spark, folder), size=4, percent=80)


def piece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each document's piece ids, and the digest of the text decoded from them."""
    from .pieces import encode_pieces
    return encode_pieces(_documents(spark, folder), _tokenizer(tokenizers, PIECE_MODEL), with_ids=False)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document."""
    return personal_data.personal_spans(_documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's token count, and whether it exceeds a context of 512."""
    from .token_counts import count_tokens
    return count_tokens(_documents(spark, folder), _tokenizer(tokenizers, BYTE_VOCABULARY))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, by group, with the one that stays."""
    return exact_copies.exact_copies(_documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in batches of a byte budget with the least padding."""
    lengths = _documents(spark, folder).select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return packing.pack(lengths, "n_bytes", BATCH_TOKENS, "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    return repeats.remove_repeats(_documents(spark, folder))


def chat_transcripts(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations and of their text under the loss mask."""
    return chat.chat_digests(turns)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint against an edited text and the next document."""
    return fingerprints.compare_fingerprints(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by models that never saw a fifth of the documents (``held_out``)."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cost", "accepted")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and a digest of the items' ids."""
    found = benchmark_text.find_benchmark_text(_documents(spark, folder), _table(spark, folder, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual their links are."""
    from .alignment import align_tokenizers
    return align_tokenizers(_documents(spark, folder), _tokenizer(tokenizers, BYTE_VOCABULARY), _tokenizer(tokenizers, PIECE_MODEL),
                            with_groups=False)


def vector_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding as four bytes, with the error of that and the digest of the codebooks."""
    vectors = _table(spark, folder, "embeddings")
    books = vector_codes.fit_codebooks(vectors)
    digest = F.lit(books.digest() if books else "")
    return vector_codes.encode_vectors(vectors, books).withColumn("codebooks_sha256", digest)
