"""Comment-text jobs: cleaning, segmentation, postings, filtering and term counts,
plus plain whitespace word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.functions.text import clean_text
from tableworks.operators.metrics import top_k_per_group, word_counts
from tableworks.operators.text import (
    Dictionary, filter_tokens, prepare_dictionary, segment, segment_tasks, term_counts, token_offsets)
from tableworks.operators.ranking import global_row_number
from tableworks.session import checkpointed, run_folder
from tableworks.sources.catalog import read_table
from tableworks.sources.files import read_lines, write_delimited


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_posts")


def dictionary(spark: SparkSession, data_dir: str):
    return prepare_dictionary(read_table(spark, data_dir, "term_dict", spread=False))


def cleaned_tokens(spark: SparkSession, posts: DataFrame, data_dir: str, tasks: int | None = None) -> DataFrame:
    """Tokens of the cleaned content of each post: (comment_id, pos, token, tag)."""
    cleaned = posts.select("comment_id", clean_text(F.col("content")).alias("clean"))
    return segment(cleaned, "comment_id", "clean", dictionary(spark, data_dir), tasks)


def comment_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment with its cleaned text."""
    return comments(spark, data_dir).select("comment_id", clean_text(F.col("content")).alias("clean"))


def comment_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary segmentation of every cleaned comment: (comment_id, pos, token, tag)."""
    return cleaned_tokens(spark, comments(spark, data_dir), data_dir)


def comment_token_offsets_job(spark: SparkSession, data_dir: str, mode: str = "search") -> DataFrame:
    """Postings (comment_id, token, start, end) of the segmented comments."""
    posts = comments(spark, data_dir)
    tokens = cleaned_tokens(spark, posts, data_dir, segment_tasks(posts, "content"))
    return token_offsets(tokens, "comment_id", dictionary(spark, data_dir), mode)


def raw_filtered_tokens(spark: SparkSession, data_dir: str, min_len: int = 1) -> DataFrame:
    """Tokens of the raw (uncleaned) content with stop words and noise removed."""
    posts = comments(spark, data_dir)
    tokens = segment(posts, "comment_id", "content", dictionary(spark, data_dir))
    stops = read_table(spark, data_dir, "stop_terms", spread=False)
    return filter_tokens(tokens, stops, min_len)


def comment_token_filter_job(spark: SparkSession, data_dir: str, min_len: int = 1) -> DataFrame:
    """Kept tokens (comment_id, pos, token) after dropping stop words and noise."""
    return raw_filtered_tokens(spark, data_dir, min_len).select("comment_id", "pos", "token")


def comment_term_counts_filtered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each kept token over all comments, unordered."""
    return term_counts(raw_filtered_tokens(spark, data_dir, 1))


def ranked_terms(spark: SparkSession, posts: DataFrame, data_dir: str) -> DataFrame:
    """(token, n, rank) of cleaned-and-segmented terms of two or more characters,
    ranked by n descending then token."""
    counts = term_counts(cleaned_tokens(spark, posts, data_dir), min_len=2)
    return global_row_number(counts, [F.col("n").desc(), F.col("token").asc()])


def comment_term_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked term counts of the comments read from the Parquet table."""
    return ranked_terms(spark, comments(spark, data_dir), data_dir)


def product_top_terms_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per product code, its k most frequent cleaned terms of two or more characters."""
    posts = comments(spark, data_dir)
    tokens = cleaned_tokens(spark, posts, data_dir).where(F.length("token") >= 2)
    with_product = tokens.join(posts.select("comment_id", "product_code"), "comment_id")
    counts = with_product.groupBy("product_code", "token").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["product_code"], [F.col("n").desc(), F.col("token").asc()], k)
    return ranked.select("product_code", "rank", "token", "n")


def save_search_index(postings: DataFrame, path: str) -> None:
    """Save how often each comment holds each token, in token order, so that a search reads few row groups."""
    (postings.groupBy("token", "comment_id").agg(F.count("*").alias("n_hits"))
     .repartitionByRange("token", "comment_id").sortWithinPartitions("token", "comment_id")
     .write.mode("errorifexists").parquet(path))


def search_comments(spark: SparkSession, index: str, searches: list[str], words: Dictionary, k: int = 10) -> DataFrame:
    """The best ``k`` comments of a saved index for each search: most different tokens first, then most hits."""
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    cut = segment(asked.select("search", clean_text(F.col("search")).alias("clean")), "search", "clean", words)
    tokens = checkpointed(token_offsets(cut, "search", words, "search").select("search", "token").distinct())
    # The tokens of the searches, few as they are, become a filter on the scan.
    sought = [r["token"] for r in tokens.select("token").distinct().collect()]
    hits = spark.read.parquet(index).where(F.col("token").isin(sought)).join(tokens, "token")
    found = hits.groupBy("search", "comment_id").agg(F.count("*").cast("int").alias("n_tokens"), F.sum("n_hits").alias("n_hits"))
    best = top_k_per_group(found, ["search"], [F.desc("n_tokens"), F.desc("n_hits"), F.asc("comment_id")], k)
    return best.select("search", "rank", "comment_id", "n_tokens", "n_hits")


def comment_search_job(spark: SparkSession, data_dir: str, searches: tuple[str, ...] = ("一具", "一和下", "我们 GPS"),
                       k: int = 10, index: str | None = None) -> DataFrame:
    """Save a search index of the comments and answer ``searches`` from it, best matches first."""
    path = index or run_folder(spark, "comment_search")
    save_search_index(comment_token_offsets_job(spark, data_dir, "index"), path)
    return search_comments(spark, path, list(searches), dictionary(spark, data_dir), k)


def line_word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whitespace-run word counts of comment content, also written as word<TAB>count text."""
    counts = checkpointed(word_counts(comments(spark, data_dir), "content"))
    write_delimited(counts, output or run_folder(spark, "line_word_count"), sep="\t", mode="overwrite")
    return counts


def text_folder_word_count_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whitespace-run word counts over all text files of ``folder``, also written as word<TAB>count text."""
    counts = checkpointed(word_counts(read_lines(spark, folder), "value"))
    write_delimited(counts, output or run_folder(spark, "text_folder_word_count"), sep="\t", mode="overwrite")
    return counts


# DuckDB statements for whitespace word counts.
LINE_WORD_COUNT_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(content, '[ \\t\\n\\r\\f]+')) AS word FROM comment_posts
  WHERE content IS NOT NULL)
WHERE word <> '' GROUP BY word
"""
