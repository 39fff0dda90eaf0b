"""The operators applied to a folder of tables.

Each function takes ``(spark, root)``, reads whole tables and returns one row
per document, conversation or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    chat,
    decontaminate,
    language,
    licenses,
    mixing,
    prefix_trie,
    quality,
    sharding,
    simhash,
    tokens,
    topk,
    urls,
    whitening,
)
from shelfwise.llm.vectors import is_finite_vector, on_grid
from shelfwise.sources.storage import checkpoint
from shelfwise.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_TOKENS = 1024
MIX_WEIGHTS = [3.0, 1.0, 2.0]
SHARD_BYTES = 32 << 20
WHITE_COMPONENTS = 16
#: Embeddings are whitened as whole numbers on a grid that starts here.
GRID_OFFSET = 1_000_000
WHITENED_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                   "identity_error double")
URL_RULES = [
    ("com/", urls.ALLOW), ("example.com/en/", urls.BLOCK), ("www.example.com/en/", urls.ALLOW),
    ("net/es/", urls.BLOCK), ("net/fr/", urls.BLOCK),
]


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(found)), ",")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels per document, with the places of the plain phrases."""
    docs = read_table(spark, root, "documents")
    scan = F.col("scan")
    places = F.transform(scan["phrases"], lambda p: p["word"])
    plain = F.transform(scan["phrases"], lambda p: p["label"])
    ruled = F.transform(scan["detections"], lambda d: d["label"])
    return docs.select("doc_id", licenses.scan_licenses("text").alias("scan")).select(
        "doc_id", scan["n_words"].alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        _labels(plain).alias("base_labels"), _labels(F.concat(plain, ruled)).alias("labels"),
        licenses.license_score(scan).alias("score"), scan["detections"].alias("detections"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds the context length."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    n_tokens = tokens.count_tokens("text", path)
    return read_table(spark, root, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as rows of turns, and digest what reads back
    from the formatted text: all turns, and the text that counts for the loss."""
    turns = chat.turns_of_rows(conversations.select("conv_id", "turn", "role", "text"), "conv_id")
    formatted = turns.select("conv_id", chat.format_turns("turns").alias("segments")).select(
        "conv_id", chat.joined_text("segments").alias("formatted"), chat.loss_text("segments").alias("loss"))
    lines = F.transform(chat.read_turns("formatted"),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id", lines.alias("lines"), "loss", F.char_length("formatted").cast("long").alias("formatted_chars")
    ).select("conv_id", F.size("lines").cast("long").alias("n_turns"),
             F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
             F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
             "formatted_chars")


def shared_prefixes(conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations ``(conv_id, turns)`` share, with what encoding
    it once would save and a digest of the ids of the conversations that end there."""
    nodes, ends = prefix_trie.prefix_trie(conversations)
    return nodes.join(prefix_trie.id_list_digests(ends), "node", "left").select(
        F.col("first_id").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.col("parent_first_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of each document."""
    return mixing.mix_sources(read_table(spark, root, "documents"), MIX_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics per document and whether it is good enough to keep."""
    statistics = checkpoint(quality.text_statistics(read_table(spark, root, "documents")))
    rules = quality.learn_rules(statistics, read_table(spark, root, "labels"))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (statistics.withColumn("base_failed", base_failed)
            .withColumn("rule", quality.rejected_by(rules))
            .select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, with the shard's bytes and rows."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, SHARD_BYTES).drop("text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of each document; a quarter is held out of training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.fit_language_model(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", language.predict_language(model, "text").alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside benchmark passages, and the items they are from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_hits(docs, read_table(spark, root, "benchmark"), "hits")
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "hits.n_words", n_hit.alias("n_hit"),
                        F.size("hits.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256")
                        ).withColumn("contaminated", F.col("n_hit") > 0)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding, one row each.

    ``deviation`` is NULL where it exceeds 64 bits."""
    rows = read_table(spark, root, "embeddings").where(is_finite_vector("embedding")).select(
        "vec_id", on_grid("embedding", offset=GRID_OFFSET).alias("x"))
    model = whitening.fit_whitening(rows, "x", WHITE_COMPONENTS)
    if model is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    n, sums = F.lit(model.n).cast("long"), F.array(*(F.lit(int(s)).cast("long") for s in model.sums))
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    return (whitening.usable_vectors(rows, "x")
            .select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whiten(model, "x")).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(whitening.identity_error(rows, model, "x")).alias("identity_error")))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every 20th embedding, the 20 others with the highest inner product."""
    vectors = read_table(spark, root, "embeddings").where(is_finite_vector("embedding")).select(
        "vec_id", on_grid("embedding").alias("vector"))
    return topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for each page's URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES, "judged").select("page_id", "judged.*")
