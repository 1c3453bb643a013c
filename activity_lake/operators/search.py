"""Search of review texts by a stored inverted index with BM25 ranking.

The index has one posting per word and review, sorted by word, so a question
reads only the blocks of its own words. Counts per word and over all reviews are
stored with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_lake.config import session_conf
from activity_lake.functions.text import words
from activity_lake.operators.activity import distinct_reviews
from activity_lake.sources.versioned import read_latest, write_version

SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Shuffled size of the postings that one task sorts; unpacked they take about five times the memory.
SORTED_SIZE = "16m"


def _counted_words(texts: DataFrame) -> DataFrame:
    """(review_id, length, word, times): how often each word occurs in ``texts`` (review_id, words in sorted order).

    Equal words stand together, so each is counted from its start to the next
    one's, and no task has to hold more than one review to count.
    """
    starts = F.array_compact(F.transform("words", lambda word, i: F.when(~word.eqNullSafe(F.get("words", i - 1)), i)))
    runs = texts.select("review_id", "words", F.size("words").alias("length"), starts.alias("starts"))
    counts = F.transform("starts", lambda start, i: F.struct(
        F.get("words", start).alias("word"), (F.coalesce(F.get("starts", i + 1), "length") - start).cast("long").alias("times")))
    return runs.select("review_id", "length", F.inline(counts))


def build_index(review: DataFrame, store: str) -> None:
    """Write the index of all distinct reviews with a word: ``postings``, ``words`` and ``size``."""
    spark = review.sparkSession
    postings = _counted_words(distinct_reviews(review).select("review_id", F.sort_array(words("text")).alias("words")))
    # Rebalancing splits large partitions, as those of frequent words, so each task has little to sort however many reviews there are.
    with session_conf(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": SORTED_SIZE}):
        write_version(spark, postings.hint("rebalance", "word").sortWithinPartitions("word", "review_id"), f"{store}/postings")
    written = read_latest(spark, f"{store}/postings")
    write_version(spark, written.groupBy("word").agg(F.count("*").alias("reviews")), f"{store}/words")
    # The words of a review make up its whole length, so their shares of it add up to one for each review.
    reviews = F.round(F.sum(F.col("times") / F.col("length"))).cast("long")
    size = written.agg(F.coalesce(reviews, F.lit(0)).alias("reviews"), F.sum("times").alias("length"))
    write_version(spark, size.select("reviews", (F.col("length") / F.col("reviews")).alias("mean_length")), f"{store}/size")


def questions(phrases: DataFrame, rarities: DataFrame) -> DataFrame:
    """(phrase, question, terms): the distinct words of each phrase that ``rarities`` (word, rarity) has.

    ``question`` names them, so phrases that agree in these words share it.
    """
    return (phrases.select("phrase").distinct().select("phrase", F.explode(F.array_distinct(words("phrase"))).alias("word"))
            .join(rarities, "word").groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("word", "rarity"))).alias("terms"))
            .select("phrase", F.array_join("terms.word", " ").alias("question"), "terms"))


def search(spark: SparkSession, store: str, phrases: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` reviews per phrase: phrase, rank, review_id, score.

    A phrase is searched by those of its distinct words that any review has,
    whatever their case; phrases that agree in these are searched once. The
    postings of all asked words are brought together by review before they are
    scored, so what is shuffled doesn't grow with the number of phrases. Ties go to
    the lower review_id.
    """
    size = read_latest(spark, f"{store}/size").first()
    if not size.reviews:
        return spark.createDataFrame([], "phrase string, rank int, review_id string, score double")
    rarity = F.log(1 + (size.reviews - F.col("reviews") + 0.5) / (F.col("reviews") + 0.5))
    known = questions(phrases, read_latest(spark, f"{store}/words").select("word", rarity.alias("rarity")))
    terms = known.select("question", F.inline("terms")).distinct()
    asked = read_latest(spark, f"{store}/postings").join(terms.select("word").distinct(), "word", "left_semi").repartition("review_id")
    longer = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / size.mean_length
    weight = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * longer)
    scores = asked.join(terms, "word").groupBy("question", "review_id").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("question").orderBy(F.desc("score"), "review_id")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(known, "question").join(phrases.select("phrase"), "phrase").select("phrase", "rank", "review_id", "score"))
