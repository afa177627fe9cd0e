"""Bayesian language identification that combines text content with declared language and host metadata.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | suffix, domain, host)

The text model is naive Bayes over byte trigrams, trained on all texts that declare a language. The prior
is the language distribution of the text's host, smoothed hierarchically towards its domain, its top-level
domain (suffix) and the whole corpus. The text likelihood therefore dominates for long texts, while short
texts are classified mainly by their declared language and the host prior.
"""

import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, materialize, run_with_metrics
from riverledger.llm.batches import in_small_batches
from riverledger.llm.columns import bind_once, extract_host, sanitize_text
from riverledger.llm.documents import text_hash, exclude_documents
from riverledger.llm.kernels import trigrams
from riverledger.operators.salting import lookup_join

log = logging.getLogger(__name__)

UNDETERMINED_LANGUAGE = "und"

# Country-code top-level domains (ccTLDs), grouped by their primary language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Multiplier applied to the prior odds of a ccTLD's primary language.
COUNTRY_ODDS = 20.0

# Maximum number of trigram counts to collect to the driver and broadcast: about 250 languages using every bucket.
MAX_MODEL_COUNTS = 2**25

# Minimum probability mass that each language spreads uniformly over all buckets to cover unseen trigrams.
_UNSEEN_SHARE = 0.01

# Each byte appears in three trigrams, so summed log-likelihoods count the same evidence three times.
_TRIGRAM_OVERLAP = 3

_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
_HTML_ENTITY_PATTERN = r"&#?\w+;|\xA0"
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


def extract_document_evidence(docs: DataFrame) -> DataFrame:
    """Map documents to the evidence schema, using `lang` as the declared language and `source` as the host."""
    return docs.select(
        "doc_id",
        text_hash(),
        "text",
        F.col("lang").alias("declared"),
        F.col("source").alias("address"),
    )


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Map web pages to the evidence schema: decoded visible text, the language declared in the markup, and the URL."""
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
            for pattern in _LANG_DECLARATION_PATTERNS
        )
    )
    stripped_pages = pages.select(
        "page_id",
        F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text"),
        declared.alias("declared"),
        F.col("url").alias("address"),
    )
    decoded = F.try_reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        "text",
    )
    clean_text = F.regexp_replace(
        F.coalesce(decoded, "text"), _HTML_ENTITY_PATTERN, " "
    )
    return stripped_pages.withColumn(
        "text", F.when(F.col("text").contains("&"), clean_text).otherwise(F.col("text"))
    )


def _language_codes_array(languages: Sequence[str]) -> Column:
    """Build a constant array of language codes from one string literal, avoiding a JVM call per code."""
    return F.array_remove(F.split(F.lit(" ".join(languages)), " "), "")


def _declared_language() -> Column:
    """Extract the primary subtag of the declared language (e.g. `de` from `DE-at`), or null if there is none."""
    code = F.regexp_extract(F.lower("declared"), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return F.when(~code.isin("", UNDETERMINED_LANGUAGE), code).alias("declared")


def _assign_fold() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(2)).alias("fold")


def _compute_log_ratios(buckets: np.ndarray, counts: np.ndarray) -> trigrams.LogRatios:
    """Compute each bucket's log probability ratio against a uniform distribution from the observed `counts`.

    Witten-Bell smoothing (1991) estimates the probability of unseen trigrams, so a language with little
    training data is not ruled out by words that are missing from it.
    """
    total = max(counts.sum(), 1)
    unseen_mass = max(len(counts) / (len(counts) + total), _UNSEEN_SHARE)
    seen_ratios = (
        np.log((1 - unseen_mass) * counts / total * trigrams.NUM_BUCKETS + unseen_mass)
        / _TRIGRAM_OVERLAP
    )
    return trigrams.LogRatios(
        buckets.astype(np.uint16),
        seen_ratios.astype(np.float32),
        math.log(unseen_mass) / _TRIGRAM_OVERLAP,
    )


@dataclass(frozen=True, eq=False)
class TextModel:
    """Log probability ratios against a uniform distribution, per fold, language and trigram bucket.

    Texts are hashed into two folds, and each fold is scored with the other's counts to prevent label leakage.
    The first language is `UNDETERMINED_LANGUAGE`, a uniform baseline that scores highest when a text matches
    no other language. Storage is sparse: each language holds only its observed buckets.
    """

    languages: tuple[str, ...]
    log_ratios: list[list[trigrams.LogRatios]]

    @classmethod
    @in_small_batches
    def fit(cls, evidence: DataFrame) -> "TextModel":
        """Fit the model on the trigram counts of all texts that declare a language, including rare languages.

        A language whose texts are all in one fold uses that fold's counts for both. Raises `ValueError`, rather
        than dropping languages, if the number of counts exceeds `MAX_MODEL_COUNTS`.
        """
        labelled = evidence.select(
            _declared_language(), _assign_fold(), sanitize_text()
        ).filter("declared IS NOT NULL")
        codes = sorted(
            row.declared for row in labelled.select("declared").distinct().collect()
        )
        language_index = (
            F.array_position(_language_codes_array(codes), F.col("declared")) - 1
        )
        trigram_counts = (
            labelled.select(
                (2 * language_index + F.col("fold")).alias("sample"), "text"
            )
            .mapInArrow(trigrams.count, "sample int, bucket int, count long")
            .groupBy("sample", "bucket")
            .agg(F.sum("count").alias("count"))
        )
        trigram_counts, metrics = run_with_metrics(
            materialize, trigram_counts, counts=F.count("*")
        )
        if metrics["counts"] > MAX_MODEL_COUNTS:
            raise ValueError(
                f"A model of {len(codes)} languages is too large to broadcast; clear the false codes."
            )
        samples, buckets, counts = (
            column.to_numpy()
            for column in trigram_counts.toArrow().sort_by("sample").columns
        )
        offsets = np.searchsorted(samples, np.arange(2 * len(codes) + 1))
        in_fold = [
            _compute_log_ratios(buckets[start:end], counts[start:end])
            for start, end in pairwise(offsets)
        ]
        out_of_fold = [
            in_fold[i ^ 1] if len(in_fold[i ^ 1].buckets) else in_fold[i]
            for i in range(len(in_fold))
        ]
        uniform = trigrams.LogRatios(
            np.empty(0, np.uint16), np.empty(0, np.float32), 0.0
        )
        return cls(
            (UNDETERMINED_LANGUAGE, *codes),
            [[uniform, *out_of_fold[fold::2]] for fold in range(2)],
        )


def _normalise_odds(odds: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return bind_once(odds, divide_by_sum)


def _multiply_elementwise(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _most_likely_language(languages: Sequence[str], scores_col: str) -> Column:
    return _language_codes_array(languages)[
        F.array_position(scores_col, F.array_max(scores_col)).cast("int") - 1
    ]


def _build_prior_odds(
    languages: Sequence[str], favoured_language: Column, odds: float
) -> Column:
    return F.transform(
        _language_codes_array(languages),
        lambda code: F.when(code == favoured_language, odds).otherwise(1.0),
    )


def compute_host_odds(
    scored: DataFrame, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Compute language `odds` per `host`: summed `by_text` probabilities plus `smoothing` pseudo-counts from its domain."""

    def sum_elementwise(df: DataFrame, column: str, *keys: str) -> DataFrame:
        return (
            df.select(*keys, F.posexplode(column).alias("at", "share"))
            .groupBy(*keys, "at")
            .agg(F.sum("share").alias("total"))
            .groupBy(*keys)
            .agg(F.expr("sort_array(collect_list(struct(at, total))).total AS texts"))
        )

    def smooth_towards(parent_odds: Column) -> Column:
        return F.zip_with(
            "texts",
            _normalise_odds(parent_odds),
            lambda count, prior: count + smoothing * prior,
        ).alias("odds")

    host_counts = materialize(
        sum_elementwise(scored, "by_text", "host")
        .withColumn(
            "domain",
            F.coalesce(
                F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")),
                "host",
            ),
        )
        .withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
    )
    corpus_counts = sum_elementwise(host_counts, "texts").first().texts or [0.0] * len(
        languages
    )
    language_by_suffix = F.create_map(
        *(
            F.lit(item)
            for code, suffixes in COUNTRY_SUFFIXES.items()
            for suffix in suffixes
            for item in (suffix, code)
        )
    )
    corpus_odds = F.expr(f"array({', '.join(f'{n + 1}D' for n in corpus_counts)})")
    country_odds = _multiply_elementwise(
        _build_prior_odds(languages, language_by_suffix[F.col("suffix")], COUNTRY_ODDS),
        corpus_odds,
    )
    odds = sum_elementwise(host_counts, "texts", "suffix").select(
        "suffix", smooth_towards(country_odds)
    )
    domain_counts = sum_elementwise(host_counts, "texts", "suffix", "domain")
    for level, parent_level, level_counts in (
        ("domain", "suffix", domain_counts),
        ("host", "domain", host_counts),
    ):
        with_parent_odds = lookup_join(
            level_counts, LookupTable(odds, packed="odds"), parent_level, spread=level
        )
        odds = with_parent_odds.select(level, smooth_towards(F.col("odds")))
    return odds


@in_small_batches
def identify_languages(
    evidence: DataFrame,
    keys: Sequence[str],
    model: TextModel | None = None,
    accepted: Collection[str] | None = None,
    min_confidence: float = 0.8,
    declared_reliability: float = 0.9,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each row's `keys`, predicted `language`, `confidence`, `kept` flag and the prediction of each signal.

    `evidence` must have `text`, the `declared` language and an `address` (a URL or host name). If no `model` is
    given, one is fitted on `evidence`. `declared_reliability` is the probability that a declaration is correct.
    The host prior is leave-one-out, so it excludes the text's own contribution. A row is kept if its language is
    in `accepted` and its confidence is at least `min_confidence`.

    By default all languages are accepted, including those missing from the model. A text that matches no known
    language and declares none is then labelled `und`, flagged `unmodelled` and kept, so low label coverage does
    not cause clean text to be dropped. Rejected texts are those that are null, contain no letters, are ambiguous
    between known languages, or declare a known language but match none.

    Texts are never truncated. Null or unknown declarations are ignored, and null addresses are treated as one host.
    Ties resolve to the first language code. Returns one row per input row, so empty input gives empty output.
    Other columns are ignored.
    """
    if not 0 < declared_reliability < 1 or smoothing <= 0:
        raise ValueError(
            "declared_reliability must lie between 0 and 1, and smoothing must be positive."
        )
    model = model or TextModel.fit(evidence)
    languages = model.languages
    passthrough_cols = [
        F.struct(*keys).alias("keys"),
        _declared_language(),
        extract_host("address").alias("host"),
    ]
    schema = f"{evidence.select(passthrough_cols).schema.toDDL()}, n_trigrams long, likelihoods array<double>"
    score_batches = partial(
        trigrams.score,
        log_ratios=evidence.sparkSession.sparkContext.broadcast(model.log_ratios),
    )
    text_odds = bind_once(
        F.array_max("likelihoods"),
        lambda max_score: F.transform("likelihoods", lambda x: F.exp(x - max_score)),
    )
    fallback_probs = F.transform(
        _language_codes_array(languages),
        lambda code: (code == UNDETERMINED_LANGUAGE).cast("double"),
    )
    scored = materialize(
        evidence.select(*passthrough_cols, _assign_fold(), sanitize_text())
        .mapInArrow(score_batches, schema)
        .withColumn(
            "by_text",
            F.when(F.col("n_trigrams") > 0, _normalise_odds(text_odds)).otherwise(
                fallback_probs
            ),
        )
        .drop("likelihoods")
    )

    likelihood_ratio = (
        declared_reliability / (1 - declared_reliability) * max(len(languages) - 1, 1)
    )
    declared_odds = _build_prior_odds(languages, F.col("declared"), likelihood_ratio)
    host_odds = F.zip_with(
        "odds",
        "by_text",
        lambda odds, text_prob: F.greatest(odds - text_prob, F.lit(math.ulp(1.0))),
    )
    is_unknown = F.col("language") == UNDETERMINED_LANGUAGE
    has_letters = F.col("n_trigrams") > 0
    declares_known_language = F.array_contains(
        _language_codes_array(languages), F.coalesce("declared", F.lit(""))
    )
    is_unmodelled = is_unknown & has_letters & ~declares_known_language
    if accepted is None:
        is_confident = F.col("confidence") + F.col("posterior")[0] >= min_confidence
        should_keep = is_unmodelled | ~is_unknown & is_confident
    else:
        should_keep = (
            ~is_unknown
            & F.col("language").isin(list(accepted))
            & (F.col("confidence") >= min_confidence)
        )
    return (
        lookup_join(
            scored,
            LookupTable(compute_host_odds(scored, languages, smoothing), packed="odds"),
            "host",
            spread="keys",
        )
        .withColumn("by_host", host_odds)
        .withColumn(
            "posterior",
            _normalise_odds(
                _multiply_elementwise(
                    _multiply_elementwise("by_text", declared_odds), "by_host"
                )
            ),
        )
        .withColumns(
            {
                "language": _most_likely_language(languages, "posterior"),
                "confidence": F.round(F.array_max("posterior"), 6),
            }
        )
        .select(
            "keys.*",
            "language",
            "confidence",
            should_keep.alias("kept"),
            is_unmodelled.alias("unmodelled"),
            _most_likely_language(languages, "by_text").alias("text_language"),
            F.col("declared").alias("declared_language"),
            _most_likely_language(languages, "by_host").alias("host_language"),
        )
    )


def filter_by_language(
    docs: DataFrame, model: TextModel | None = None, **options
) -> DataFrame:
    """Filter `docs` to the rows that `identify_languages` keeps with the given `options`, preserving all columns.

    Logs a warning if no `model` is given and no row declares a language, since there is then no training data.
    """
    evidence = extract_document_evidence(docs)
    model = model or TextModel.fit(evidence)
    if model.languages == (UNDETERMINED_LANGUAGE,):
        log.warning("no document declares a language, so none can be identified")
    predictions = identify_languages(
        evidence, ["doc_id", "text_hash"], model, **options
    )
    return exclude_documents(docs, predictions.filter("NOT kept"))
