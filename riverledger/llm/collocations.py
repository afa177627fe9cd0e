"""Mining collocations: the phrases whose words occur together far more often than apart.

Texts are parsed into overlapping chunks at places that their content chooses. Equal chunks make one entry of a
dictionary, so a passage is counted once, with a weight, however many documents share it. All counts are exact:
hashes only decide where texts are cut and where phrases are added up.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import materialize, run_with_metrics
from riverledger.llm.batches import in_small_batches
from riverledger.llm.columns import sanitize_text
from riverledger.llm.kernels import chunks, phrases
from riverledger.operators.salting import salted_join

UNKNOWN_LANGUAGE = "und"

# A score is the Dice coefficient in millionths.
SCORE_SCALE = 1_000_000

# The mean distance between triggers. Shorter chunks find more repeats, but spend more words on overlaps.
CHUNK_WORDS = 32

# A language has a bucket for so much of its text, which bounds the distinct phrases that are added up in one place.
BUCKET_BYTES = 8 * 2**20

# So many of the largest languages are measured. The others get as many buckets as the last of these.
MEASURED_LANGUAGES = 1000

# About the most phrases that are ranked in one task.
HEAT_PHRASES = 200_000


def _language_column() -> Column:
    return F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias("lang")


def _get_bucket_counts(docs: DataFrame) -> dict[str, int]:
    sizes = docs.groupBy(_language_column()).agg(
        F.sum(F.octet_length("text")).alias("size")
    )
    largest = sizes.orderBy(F.desc("size")).take(MEASURED_LANGUAGES)
    return {lang: (size or 0) // BUCKET_BYTES + 1 for lang, size in largest}


@in_small_batches
def chunk_dictionary(
    docs: DataFrame, max_words: int = 4, chunk_words: int = CHUNK_WORDS
) -> DataFrame:
    """The distinct chunks per `lang`, each with its `frequency` in the parse and the leading words that it `owns`.

    Neighbouring chunks share `max_words - 1` words, which belong to the later one. Each word of the corpus thus has
    one owner, and that chunk holds all of every phrase of up to `max_words` words that starts there.
    """
    if max_words < 2:
        raise ValueError("Phrases have at least two words.")
    parse = partial(chunks.parse, overlap=max_words - 1, mean_words=chunk_words)
    parsed = docs.select(_language_column(), sanitize_text()).mapInArrow(
        parse, "lang string, chunk string, owns bigint"
    )
    return parsed.groupBy(parsed.columns).agg(F.count("*").alias("frequency"))


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    chunk_words: int = CHUNK_WORDS,
) -> DataFrame:
    """Per `lang`, each `phrase` of up to `max_words` words whose `count` reaches `min_count`, with its `n_words`.

    A to Z are read in lower case. Spaces and tabs part words; line breaks and `.,;:!?` also end phrases.
    Overlapping occurrences all count. The empty phrase has the number of words in the language.
    """

    def add_up(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return phrases.merge_phrase_counts(blocks, min_count)

    return (
        chunk_dictionary(docs, max_words, chunk_words)
        .sortWithinPartitions("lang")
        .mapInArrow(
            partial(
                phrases.count_in_chunks,
                longest=max_words,
                buckets=_get_bucket_counts(docs),
            ),
            phrases.BLOCK_SCHEMA,
        )
        .groupBy("lang", "n_words", "bucket")
        .applyInArrow(
            add_up, "lang string, n_words bigint, phrase string, count bigint"
        )
    )


def _subphrase_sql(first: str, length: str) -> str:
    return f"array_join(slice(words, {first}, {length}), ' ')"


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """The candidates less those inside a longer one that has `nested_percent` of their occurrences."""
    inner = (
        candidates.filter("size(words) > 2")
        .withColumn("length", F.expr("explode(sequence(2, size(words) - 1))"))
        .withColumn("first", F.expr("explode(sequence(1, size(words) - length + 1))"))
        .selectExpr(
            "lang", f"{_subphrase_sql('first', 'length')} AS phrase", "a AS around"
        )
    )
    return (
        candidates.drop("words")
        .unionByName(inner, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("a"), F.max("around").alias("around"))
        .filter(f"100BD * coalesce(around, 0) < {nested_percent}BD * a")
    )


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the counts `l` and `r` on either side of each candidate's weakest cut, its `score`, and the words `n`.

    Each side occurs at least as often as the whole, so it is among the `counts`. The left of cut 0 is the empty phrase.
    That and the commonest words are part of very many candidates. The counts grow with the corpus, so the join is
    salted rather than broadcast.
    """
    sides = (
        candidates.withColumn("words", F.split("phrase", " "))
        .withColumn("cut", F.expr("explode(sequence(0, size(words) - 1))"))
        .selectExpr(
            "lang",
            "phrase",
            "a",
            "cut",
            f"posexplode(array({_subphrase_sql('1', 'cut')}, {_subphrase_sql('cut + 1', 'size(words)')})) AS (side, part)",
        )
    )
    return (
        salted_join(sides, counts, ["lang", "part"], spread="phrase")
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            F.expr("max(count) FILTER (WHERE side = 0) AS l"),
            F.expr("max(count) FILTER (WHERE side = 1) AS r"),
        )
        .withColumn("score", F.expr(f"({2 * SCORE_SCALE}BD * a) div (0BD + l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(
            F.expr("min(struct(score, cut, l, r)) FILTER (WHERE cut > 0) AS weakest"),
            F.expr("max(l) FILTER (WHERE cut = 0) AS n"),
        )
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def _select_top_phrases(scored: DataFrame, top: int, at_most: int) -> DataFrame:
    """The `top` phrases of each language with their `rank`, out of `at_most`. Many are first thinned out in heats."""

    def winners(rows: DataFrame, *heat: Column) -> DataFrame:
        order = Window.partitionBy("lang", *heat).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return rows.withColumn("rank", F.row_number().over(order).cast("long")).filter(
            F.col("rank") <= top
        )

    while (heats := math.ceil(at_most / max(HEAT_PHRASES, 4 * top))) > 1:
        scored = winners(scored, F.pmod(F.xxhash64("phrase"), F.lit(heats)))
        at_most = heats * top
    return winners(scored)


def rank_phrases(
    counts: DataFrame, top: int = 2000, nested_percent: int = 80
) -> DataFrame:
    """Rank the result of `count_phrases` as `mine_collocations` describes."""
    known, seen = run_with_metrics(
        materialize, counts.withColumnRenamed("phrase", "part"), phrases=F.count("*")
    )
    candidates = known.filter("n_words > 1").selectExpr(
        "lang", "part AS phrase", "count AS a", "split(part, ' ') AS words"
    )
    scored = _score_candidates(
        materialize(_drop_nested_phrases(candidates, nested_percent)), known
    )
    return _select_top_phrases(scored, top, seen["phrases"]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    top: int = 2000,
    nested_percent: int = 80,
) -> DataFrame:
    """The `top` collocations per `lang` among the phrases of 2 to `max_words` words that occur `min_count` times.

    A phrase occurs `a` times among the language's `n` words. Cut in two, its parts occur `l` and `r` times, which
    gives the `score` 2a / (l + r) in whole millionths. The lowest-scoring cut counts, and of equal ones the first.
    A phrase is left out if a longer candidate around it occurs `nested_percent` times as often, in hundredths.
    `rank` goes by score, then by `a`, then by the phrase's bytes, so there are no ties.

    A null or empty text has no words, and a null language is `und`. Repeated rows count each time. Texts of any
    length are read in full. No documents give no rows, and columns other than `text` and `lang` are ignored.
    """
    return rank_phrases(count_phrases(docs, max_words, min_count), top, nested_percent)
