"""The corpus operators applied to the ``documents`` table of a folder, one row per document or piece.

Each function takes ``(spark, data_dir)``, runs one operator over the whole table and reports what
it did in a few comparable columns: counts, checksums, scores and verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm import (
    fingerprints,
    importance_sampling,
    language,
    license_scan,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    token_store,
    word_table,
)
from rentscope.llm.token_ids import default_tokenizer
from rentscope.storage import TableStore


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of words, places of the known license phrases, and all license labels."""
    found = license_scan.find_notices(_documents(spark, data_dir).select("doc_id", "text"))
    places = F.filter("found", lambda s: s["phrase"])
    starts = F.transform(places, lambda s: s["first_word"].cast("long"))

    def labels(spans: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))))

    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(places).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["share"])), F.lit(0.0)).alias("score"))


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Per document: its size and checksum, and the shard and slot that the shuffle gives it."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(rows, ["doc_id", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _by_range(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``_range``, a range of doc_id, and per range the document that follows its last one.

    "Follows" is by falling doc_id (nulls last, ties by checksum); the highest follows the lowest."""
    ranges = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    below = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < key)) if cuts else F.lit(0)
    docs = docs.withColumns({"_key": key, "_tie": F.crc32(F.col("text").cast("binary")), "_range": below})
    tops = sorted(docs.groupBy("_range").agg(F.max("_key")).collect())  # one row per range
    follower = docs.sparkSession.createDataFrame(
        [(r, *tops[i - 1]) for i, (r, _) in enumerate(tops)], "_before int, _range int, _key long")
    return docs, (docs.join(F.broadcast(follower), ["_range", "_key"])
                  .groupBy(F.col("_before").alias("_range")).agg(F.min_by("text", "_tie").alias("text")))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of the text with its second half replaced, and how alike they are.

    The second half gives way to as much of the start of the next document, by falling doc_id. The
    likeness to that next document's own fingerprint shows what unrelated texts score."""
    docs = _documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fingerprints.fit_lexicon(docs)
    ranged, followers = _by_range(docs)
    followers = fingerprints.add_fingerprint(followers, lexicon).select(
        "_range", F.struct("text", "fingerprint").alias("_follower"))

    along = Window.partitionBy("_range").orderBy(F.desc("_key"), "_tie")
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    rows = (fingerprints.add_fingerprint(ranged, lexicon)
            .withColumn("_next", F.lead(F.struct("text", "fingerprint")).over(along))
            .join(F.broadcast(followers), "_range")
            .withColumn("_next", F.coalesce("_next", "_follower"))
            .select("doc_id", n_chars.cast("long").alias("n_chars"), "fingerprint",
                    F.col("_next.fingerprint").alias("next_fingerprint"),
                    F.concat(F.substring(F.col("text"), F.lit(1), n_chars - half),
                             F.substring(F.col("_next.text"), F.lit(1), half)).alias("edited")))
    rows = fingerprints.add_fingerprint(rows, lexicon, "edited", "edited_fingerprint")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def _fold(parts: int) -> Column:
    """A document's part among ``parts``, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how likely it is a good text, learned from the labels outside a held-out quarter."""
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    docs = _documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    rows = quality_classifier.training_rows(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    model = quality_classifier.fit_quality_model(rows.filter("NOT held_out"))
    return (rows.select("doc_id", "held_out", quality_classifier.score_features(F.col("features"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its language and how sure that is, learned outside a held-out third."""
    docs = _documents(spark, data_dir).withColumn("held_out", F.coalesce(_fold(3) == 1, F.lit(False)))
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.predict_language(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per piece of a document: its place in the packed sequences and its ids' checksum."""
    pieces = packing.pack_documents(_documents(spark, data_dir), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: its place and its ids' checksum in a token store, written and read back."""
    path = TableStore.scratch(spark, "tokens").path("store")
    token_store.write_store(_documents(spark, data_dir), path, tokenizer or default_tokenizer())
    return token_store.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its group of near-duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: surface counts, two fixed rules, and whether it is usual for its language and source."""
    rows = quality_rules.flag_outliers(_documents(spark, data_dir).select("doc_id", "lang", "source", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return (rows.select("doc_id", *(F.col(f"statistics.{n}") for n in names), "outlier", "distance")
            .select("doc_id", *names, failed.alias("base_failed"), (~failed & ~F.col("outlier")).alias("kept"), "distance"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: number and checksum of its token ids, and the checksum of the text they decode to."""
    tokenizer = tokenizer or default_tokenizer()
    coded = word_table.encode_documents(_documents(spark, data_dir), tokenizer)
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(word_table.decode_ids(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much it resembles the ``benchmark`` texts, and its place among the quarter drawn by that."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet").select("text")
    return importance_sampling.importance_sample(_documents(spark, data_dir), target).select(
        "doc_id", "n_features", "weight", "score", "rank")


#: Secrets whose places are also counted apart.
BASE_SECRETS = ("assign", "access", "hex")


def secret_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of secrets of the three base kinds, a checksum of their places, and all places."""
    ledger = secret_scan.SecretLedger(TableStore.scratch(spark, "secrets"))
    found = ledger.scan(_documents(spark, data_dir).select("doc_id", "text"))

    def places(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_SECRETS]
    return found.select("doc_id", *counts, F.sha2(places(of(*BASE_SECRETS)), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
