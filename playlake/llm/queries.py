"""Queries that apply each operator to a full corpus table with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import (
    chat,
    decontamination,
    embedding_dedup,
    html_extraction,
    lexical_search,
    lm_scoring,
    minhash,
    mixing,
    prefix_trie,
    quality,
    sharding,
    suffix_dedup,
    tables,
    url_filter,
)

N_SHARDS = 16
# Crawl rules as (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = tables.read(spark, data_dir, "pages")
    text = html_extraction.main_text(html_extraction.fit(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at a cosine similarity of at least 0.95, and its connected component."""
    return embedding_dedup.near_duplicates(
        tables.read(spark, data_dir, "embeddings"), threshold=0.95
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to its host's links."""
    rules = spark.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)))
    )
    return url_filter.classify_pages(
        tables.read(spark, data_dir, "pages"), rules.toDF("verdict", "host", "path")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings, returning removal statistics and the remaining `text` per document.

    The digest covers the remaining bytes. In `text`, a partially removed character is replaced with U+FFFD.
    """
    return suffix_dedup.remove_repeats(
        tables.read(spark, data_dir, "documents"), window=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("spans") > 0).alias("has_repeat"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using a model trained without the `held_out` labels."""
    docs = tables.read(spark, data_dir, "documents")
    model = quality.fit(docs, tables.load_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id",
        tables.is_held_out(F.col("doc_id")).alias("held_out"),
        quality.score(model, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def conversation_digests(
    spark: SparkSession, data_dir: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format each conversation, including those in `extra_turns`, and compute digests from the formatted output."""
    turns = tables.read(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    return chat.compute_digests(
        chat.format_conversations(
            turns if extra_turns is None else turns.unionByName(extra_turns)
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, flagging it as contaminated at 5% overlap."""
    docs, benchmark = (
        tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_overlap(docs, benchmark, "found", window=13).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("found"), percent=5).alias(
            "contaminated"
        ),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    docs = tables.read(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        sharding.size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome in the largest square-root-weighted mixture.

    Target shares are proportional to the square roots of the current shares, and topics are learned from the texts. A
    scarce value that can't fill its share is kept in full. Where targets conflict, topic targets are relaxed first,
    then language targets.
    """
    docs = tables.read(spark, data_dir, "documents")
    mixture, _ = mixing.compute_mixture_sample(
        docs, F.struct("doc_id", "source", "lang")
    )
    return mixture.select("row.*", "n_tokens", "topic", "probability", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    scheme = minhash.MinHash(shingle_words=3, percent=85)
    return minhash.near_duplicates(tables.read(spark, data_dir, "documents"), scheme)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Pitman-Yor trigram model, with 1/7 `held_out` from training."""
    held_out = (tables.id_checksum(F.col("doc_id")) % 7).eqNullSafe(2)
    scores = lm_scoring.score_documents(
        tables.read(spark, data_dir, "documents"), learn_from=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25 with k1 = 1.2 and b = 0.25."""
    docs, benchmark = (
        tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(
        docs,
        benchmark,
        n_best=20,
        formula=lexical_search.Bm25(k1_tenths=12, b_percent=25),
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prefix trie nodes. Each conversation inherits up to five turns from the first id in its block of 100."""
    conv_id = F.col("conv_id")
    conversations = tables.read(spark, data_dir, "conversations")
    trie = prefix_trie.build_trie(
        conversations,
        base=conv_id - conv_id % 100,
        n_head=tables.id_checksum(conv_id) % 6,
    )
    nodes = trie.nodes.drop("ref").join(
        prefix_trie.end_digests(trie.ends), prefix_trie.NODE_KEYS, "left"
    )
    return nodes.withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )
