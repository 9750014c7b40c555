"""The corpus operators applied to the stored tables, each ``job(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm import (context_tree, decontamination, exact_dedup, hamming_search, language_id, mixing, near_dedup, quality, ranked_search,
                            sharding, token_alignment, toxicity, url_filter)
from estatelake.llm.sampling import learns_from
from estatelake.session import run_dir, shared_dir
from estatelake.sources.tables import read_table

SHARDS = 8
# A source's share of the mix by its place among the sources, and the whole mix against all words.
SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES = [5, 2, 1], 1.5, 2.0
PATH_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Trades that live on unwanted pages, and the words that name them in URLs.
SPAM_TRADES = {
    "gambling": "bet bets betting blackjack bookie bookies bookmaker bookmakers casino casinos gambling jackpot lotto poker roulette slots wager",
    "drugs": "cialis levitra oxycodone pill pills steroids tramadol valium viagra xanax",
    "sex": "camgirl camgirls escort escorts hentai milf nude nudes porn porno sex sexcam xxx",
    "advertising": "ad ads adserver adservice advert adverts banners clickbait popunder popups tracker trackers",
    "money": "payday forex quickcash getrich",
    "forgery": "counterfeit replica replicas knockoff fakeid",
    "piracy": "crack cracks keygen keygens nulled serialz warez",
    "fraud": "malware phishing scam scams spyware",
    "link selling": "backlink backlinks linkfarm spam spammer",
}
# Words of so many letters also count inside longer ones, as in bestcasinoonline.
LONG_WORD = 6
# Marks that stand in machine-made text: decorated, shouted or tabulated words.
DECORATION = r"[*]{3}|%%%|[$]{3}|&&&|###|!!| [|] "


def size_in_words(text: Column) -> Column:
    """Words between ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shuffled shards, and the shard each would have with one shard more."""
    docs = read_table(spark, tables, "documents")
    written = sharding.write_shards(docs, run_dir(spark, "shards"), SHARDS)
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and the items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often the mix takes each document, next to the size and target of its source in words."""
    shared_dir(spark)
    docs = read_table(spark, tables, "documents").select("doc_id", "source", size_in_words(F.col("text")).alias("words"))
    # The sizes are read three times; stored, the texts are read once.
    mixed = mixing.mix(docs.checkpoint(), F.col("words"), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "copies", "source")


def names_trade(url: Column, trades: dict[str, str]) -> Column:
    """Whether a word of one of the trades stands in the host or path of the URL."""
    words = sorted({word for listed in trades.values() for word in listed.split()})
    inside = "|".join(word for word in words if len(word) >= LONG_WORD)
    alone = "|".join(word for word in words if len(word) < LONG_WORD)
    place = F.lower(F.concat(url_filter.url_host(url), url_filter.url_path(url)))
    return F.coalesce(place.rlike("|".join(p for p in (inside, f"(?<![a-z])(?:{alone})(?![a-z])" if alone else "") if p)) if words else F.lit(False),
                      F.lit(False))


def page_is_bad(url: Column, html: Column, trades: dict[str, str] = SPAM_TRADES) -> Column:
    """Outcome of a page: bad when its URL names a spam trade, or with a decoration mark for every hundred
    characters. Null without content."""
    decorated = F.regexp_count(html, F.lit(DECORATION)) * 100 >= F.length(html)
    return F.when(F.length(html) > 0, decorated | names_trade(url, trades))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL may be crawled, by path rules and the reputation of its host."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", page_is_bad(F.col("url"), F.col("html")).alias("was_bad"))
    return url_filter.judge_urls(pages, F.col("was_bad"), PATH_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "n_labelled", "bad_rate", "bad_rate_low")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    learns = learns_from(F.col("doc_id"), 3)
    model = language_id.fit(docs.filter(learns))
    return language_id.predict(docs.select("doc_id", "text"), model).select("doc_id", (~learns).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from two of three folds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    learns = learns_from(F.col("doc_id"), 3)
    net = toxicity.fit(docs.filter(learns), read_table(spark, tables, "labels").filter(learns))
    return toxicity.score(docs.select("doc_id", "text"), net).select("doc_id", (~learns).alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten embeddings at the smallest angle to every embedding whose id is divisible by 100."""
    rows = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    return hamming_search.nearest_vectors(rows, rows.filter(F.col("vec_id") % 100 == 0), k=10)


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The group of exact and near copies of every document."""
    return near_dedup.copy_groups(read_table(spark, tables, "documents")).select(
        "doc_id", F.col("group").alias("group_id"), "n_links", (F.col("group") == F.col("doc_id")).alias("keep"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from heuristic votes alone."""
    return quality.judge_quality(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text")


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a model of four of five folds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return context_tree.score_texts(docs, learns_from(F.col("doc_id"), 5)).select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The document that stays for every group of equal texts."""
    return exact_dedup.find_copies(read_table(spark, tables, "documents"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), k=50)


def token_links(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document. ``tokenizers``: their folder, by default TOKENIZER_DIR."""
    return token_alignment.align_tokens(read_table(spark, tables, "documents"), tokenizers or os.environ["TOKENIZER_DIR"])
