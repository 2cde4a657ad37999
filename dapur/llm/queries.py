"""Corpus jobs over a folder of tables, each ``job(spark, location) -> DataFrame``."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dapur.llm import best_fit, bpe, filter_audit, fingerprint, language, minhash, packing, sharding, suffixes, toxicity, vector_codes, wavelet
from dapur.llm.sampling import fold, read_documents, sample_texts
from dapur.llm.tokens import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents of four folds in five."""
    docs = read_documents(spark, location)
    labels = spark.read.parquet(f"{location}/labels.parquet").select("doc_id", "toxic")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.train(sample_texts(docs.select("doc_id", "text"), labels.where(~held_out), "toxic", "doc_id", 2000))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
                         "toxicity.spans").select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of every document and its half-edited form, with their likeness."""
    compared = fingerprint.compare_edited(read_documents(spark, location))
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint.as_text("own").alias("fingerprint"),
        fingerprint.as_text("edited").alias("edited_fingerprint"), fingerprint.likeness("own", "edited").alias("near_edited"),
        fingerprint.likeness("own", "next").alias("near_next"), "near_docs")


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts share a shard."""
    placed = sharding.shard_by_size(read_documents(spark, location), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def stored_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Write the corpus as token shards and summarise each document as read back from them."""
    stored = wavelet.store_tokens(read_documents(spark, location), tokenizer_path(BYTE_TOKENIZER))
    return stored.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    path = tokenizer_path(WORD_TOKENIZER)
    ids = read_documents(spark, location).select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode(F.col("ids"), path).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens."""
    pieces = packing.pack(read_documents(spark, location), tokenizer_path(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def filter_effects(spark: SparkSession, location: str) -> DataFrame:
    """What five filters remove from each source, in every order, and how many good and toxic documents go."""
    labels = spark.read.parquet(f"{location}/labels.parquet").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(read_documents(spark, location), filter_audit.style_filters(F.col("text")), labels, copies="E")


def compressed_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Four one-byte codes for every usable embedding, with the errors that they leave."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes.compress(vectors)
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.concat(*[F.lower(F.lpad(F.hex(F.col("codes")[k]), 2, "0")) for k in range(4)])
    return vector_codes.add_group_error(coded.select("vec_id", "label", code.alias("code"), "error"), "label", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whole_packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens, cutting only longer ones."""
    pieces = best_fit.pack_whole(read_documents(spark, location), tokenizer_path(WORD_TOKENIZER))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learned from three folds in four."""
    docs = read_documents(spark, location).select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate component of every document, on sets of four-word shingles."""
    return minhash.near_duplicates(read_documents(spark, location), size=4)


def passage_repeats(spark: SparkSession, location: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too."""
    return suffixes.repeated_passages(read_documents(spark, location)).withColumnRenamed("earlier", "earlier_doc_id")
