"""Licence detection for file trees, implemented in pure Spark SQL.

Candidate passages are matched against templates by cosine similarity of sparse TF-IDF vectors over word
unigrams and bigrams. A file without its own notice inherits from the nearest licence file in its own
directory or an ancestor directory.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, materialize
from riverledger.llm.columns import bind_once, null_safe_join_key, sanitize_text
from riverledger.llm.license_templates import (
    PROPRIETARY_LICENSE,
    build_default_templates,
)
from riverledger.operators.salting import lookup_join, salted_join

UNRECOGNISED_LICENSE = "NOASSERTION"

# Keyword stems that mark a line as a possible part of a notice, and the pattern for licence file names.
LICENSE_KEYWORDS = (
    "cc by",
    "cc-by",
    "cc0",
    "copyright",
    "creative commons",
    "gpl",
    "licen",
    "permi",
    "public domain",
    "redistribut",
    "rights reserved",
    "warrant",
)
LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying|copyright)(?:[-_][^.]*(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"

# Maximum number of consecutive lines without a keyword allowed within a block.
MAX_GAP = 2

# Words that distinguish licence variants. A notice must contain the same set of them as its template.
VARIANT_WORDS = (
    "affero",
    "lesser",
    "nc",
    "nd",
    "noderivatives",
    "noderivs",
    "noncommercial",
    "sa",
    "sharealike",
)

# Patterns for a grant of any licence and for a negated grant, such as "not licensed under".
_GRANT_VERB_PATTERN = (
    r"(?:licen[cs]ed|released|distributed|available|covered)\s+(?:under|by)"
)
_GRANT_PATTERN = rf"spdx-license-identifier\s*:|{_GRANT_VERB_PATTERN}(?:\s+[\w.()-]+){{0,8}}\s+(?:licen[cs]e|\w?gpl|cc[ -]by)"
_NEGATED_GRANT_PATTERN = rf"(?:not|n't|never|no longer)\s+(?:be(?:en)?\s+)?{_GRANT_VERB_PATTERN}\b.*?(?=[.;!](?!\d)|\bbut\b|\n|$)"

_VARIANT_PATTERN = rf"\b(?:{'|'.join(VARIANT_WORDS)}|library(?=\W+general))\b"
_GNU_NAME_PATTERN = r"\bgnu\W+(?:\w+\W+)?general\b"
_VERSION_PATTERN = (
    r"(?:\bv(?:ersion)?\W{0,8}|\b(?=\d\.\d|\d\W+clause))(\d(?:\.[1-9])?)(?!\d)"
)
_WRAPPED_KEYWORD_PATTERN = "|".join(
    keyword.replace(" ", r"\W+") for keyword in LICENSE_KEYWORDS
)
_SENTENCE_END_PATTERN = r"[.!?]\s"
_TERM_PATTERN = r"\d+(?:\.\d+)*+|\p{L}[\p{L}\d]*"


def _has_license_keyword(lowered: Column) -> Column:
    return reduce(or_, map(lowered.contains, LICENSE_KEYWORDS))


def _tokenize(lowered: Column) -> Column:
    return F.regexp_extract_all(
        F.replace(lowered, F.lit("licence"), F.lit("license")), F.lit(_TERM_PATTERN), 0
    )


def _concat_range(parts: Column, start: Column, end: Column) -> Column:
    return F.concat_ws(
        " ", F.transform(F.sequence(start, end), lambda i: F.get(parts, i))
    )


def _build_template_boundaries(templates: DataFrame) -> Column:
    """Build a constant map from each template's first word to its `second`, `penultimate` and `last` words and `length`."""
    boundary_sql = """struct(get(words, 1) AS second, get(words, size(words) - 2) AS penultimate,
        get(words, size(words) - 1) AS last, size(words) AS length)"""
    boundary_map = (
        templates.filter("license IS NOT NULL")
        .select(_tokenize(F.lower("text")).alias("words"))
        .filter("size(words) > 0")
        .groupBy(F.expr("get(words, 0) AS first"))
        .agg(F.expr(f"collect_set({boundary_sql}) AS outlines"))
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(first, outlines))) AS outlines"
            )
        )
    )
    return F.from_json(
        F.lit(boundary_map.select(F.to_json("outlines")).first()[0]),
        boundary_map.schema[0].dataType,
    )


def _find_template_spans(lowered: Column, boundaries: Column) -> Column:
    """Find word spans that start and end like a template, regardless of line breaks and surrounding text.

    A span may be half to twice the template's length, since notices add or omit names, addresses and clause numbers.
    """

    def find_spans(words: Column) -> Column:
        def matches_at(index: Column, word: Column) -> Column:
            return word.isNull() | (F.get(words, index) == word)

        def find_spans_for_boundary(start: Column, boundary: Column) -> Column:
            candidate_ends = F.sequence(
                start + F.shiftright(boundary.length, 1),
                start + 2 * boundary.length - 1,
            )
            ends = F.filter(
                candidate_ends,
                lambda i: matches_at(i, boundary.last)
                & matches_at(i - 1, boundary.penultimate),
            )
            return F.transform(ends, lambda end: _concat_range(words, start, end))

        def find_spans_starting_at(word: Column, start: Column) -> Column:
            prefix_matches = F.filter(
                boundaries[word],
                lambda boundary: matches_at(start + 1, boundary.second),
            )
            return F.flatten(
                F.transform(
                    prefix_matches,
                    lambda boundary: find_spans_for_boundary(start, boundary),
                )
            )

        return F.flatten(F.array_compact(F.transform(words, find_spans_starting_at)))

    return bind_once(_tokenize(lowered), find_spans)


def _extract_candidate_passages(
    text: Column, is_license_file: Column, boundaries: Column
) -> Column:
    """Extract each keyword line (alone and with the next line), each block of such lines, and a licence file's full text.

    Blank lines may separate two notices or the clauses of one, so blocks are built both with and without them.
    Sentences with a keyword and spans from `_find_template_spans` are included too, so that unrelated words on
    the same line do not lower a notice's similarity.
    """

    def extract_from_lines(lines: Column) -> Column:
        def build_passages(keyword_indices: Column) -> Column:
            def exceeds_gap(i: Column, neighbour_pos: Column) -> Column:
                return F.coalesce(
                    F.abs(i - F.get(keyword_indices, neighbour_pos)) > MAX_GAP + 1,
                    F.lit(True),
                )

            block_starts = F.filter(
                keyword_indices, lambda i, pos: exceeds_gap(i, pos - 1)
            )
            block_ends = F.filter(
                keyword_indices, lambda i, pos: exceeds_gap(i, pos + 1)
            )
            return F.concat(
                F.transform(keyword_indices, lambda i: lines[i]),
                F.transform(keyword_indices, lambda i: _concat_range(lines, i, i + 1)),
                F.zip_with(
                    block_starts,
                    block_ends,
                    lambda start, end: _concat_range(lines, start, end + 1),
                ),
            )

        return bind_once(
            F.array_compact(
                F.transform(
                    lines, lambda line, i: F.when(_has_license_keyword(line), i)
                )
            ),
            build_passages,
        )

    def extract_with_and_without_blanks(lines: Column) -> Column:
        return F.concat(
            extract_from_lines(lines),
            bind_once(
                F.filter(lines, lambda line: line.rlike(r"\p{L}")), extract_from_lines
            ),
        )

    def extract_keyword_passages(lowered: Column) -> Column:
        line_passages = bind_once(
            F.split(lowered, "\n"), extract_with_and_without_blanks
        )
        return F.concat(
            line_passages,
            F.filter(F.split(lowered, _SENTENCE_END_PATTERN), _has_license_keyword),
            _find_template_spans(lowered, boundaries),
        )

    def extract_from_text(lowered: Column) -> Column:
        # Treat a negated grant as a grant of some other, unspecified licence.
        keyword_passages = bind_once(
            F.regexp_replace(
                lowered, _NEGATED_GRANT_PATTERN, "available under some other license"
            ),
            extract_keyword_passages,
        )
        candidates = F.when(
            lowered.rlike(_WRAPPED_KEYWORD_PATTERN), keyword_passages
        ).otherwise(F.array())
        return F.array_distinct(
            F.array_compact(
                F.array_append(candidates, F.when(is_license_file, lowered))
            )
        )

    return bind_once(F.lower(text), extract_from_text)


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of every unigram and bigram in each `text`."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    terms = texts.select(
        *keys,
        F.explode(bind_once(_tokenize(F.lower("text")), append_bigrams)).alias("term"),
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the closest template's `license`, `similarity` and `evidence` for each `passage` sharing a term with one.

    Document frequency is counted per licence, so IDF emphasises the terms that distinguish licences. Terms not in
    any template get the maximum IDF. `evidence` is the similarity multiplied by the template vector's norm.
    A passage whose `VARIANT_WORDS` or version conflict with its closest template is `NOASSERTION`. So is one that
    only omits the name or version, but it gets zero evidence because it may be a fragment of a longer notice.
    """
    lowered = F.lower("text")
    license_attrs = F.struct(
        F.sort_array(
            F.array_distinct(F.regexp_extract_all(lowered, F.lit(_VARIANT_PATTERN), 0))
        ).alias("variant"),
        F.array_distinct(F.regexp_extract_all(lowered, F.lit(_VERSION_PATTERN))).alias(
            "versions"
        ),
        lowered.rlike(_GNU_NAME_PATTERN).alias("names_gnu"),
    )
    distinct_templates = templates.select("license", "text").dropna().distinct()
    keyed_templates = distinct_templates.withColumn(
        "template",
        F.struct(F.xxhash64("text").alias("id"), license_attrs.alias("terms")),
    )
    template_tf = materialize(
        _compute_term_frequencies(keyed_templates, "license", "template")
    )
    n_licenses = template_tf.select(F.count_distinct("license")).first()[0]
    doc_freqs = LookupTable(
        template_tf.groupBy("term").agg(F.count_distinct("license").alias("users"))
    )

    def compute_unit_tfidf(term_freqs: DataFrame, *keys: str) -> DataFrame:
        return (
            lookup_join(term_freqs, doc_freqs, "term", "left", keys[-1])
            .withColumn(
                "weight",
                F.expr(f"tf * (1 + ln((1 + {n_licenses}) / (1 + coalesce(users, 1))))"),
            )
            .withColumn(
                "norm",
                F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy(*keys))),
            )
            .select(*keys, "term", F.expr("weight / norm AS weight"), "norm")
        )

    postings = LookupTable(
        compute_unit_tfidf(template_tf, "license", "template").toDF(
            "license", "template", "term", "own", "length"
        )
    )
    has_version = "size(array_except(wanted.versions, terms.versions)) = 0"
    attrs_match = f"terms.variant = wanted.variant AND {has_version} AND terms.names_gnu >= wanted.names_gnu"
    attrs_conflict = f"size(array_except(terms.variant, wanted.variant)) > 0 OR size(terms.versions) > 0 AND NOT {has_version}"
    match_struct = "struct(license, similarity, evidence, template.terms AS wanted)"
    return (
        lookup_join(
            compute_unit_tfidf(
                _compute_term_frequencies(passages, "passage"), "passage"
            ),
            postings,
            "term",
            spread="passage",
        )
        .groupBy("passage", "license", "template")
        .agg(
            F.expr("round(sum(weight * own), 9) AS similarity"),
            F.max("length").alias("length"),
        )
        .withColumn("evidence", F.expr("round(similarity * length, 6)"))
        .groupBy("passage")
        .agg(
            F.expr(
                f"min_by({match_struct}, struct(-similarity, license, -evidence)) AS best"
            )
        )
        .select("passage", "best.*")
        .join(passages.select("passage", license_attrs.alias("terms")), "passage")
        .selectExpr(
            "passage",
            f"if({attrs_match}, license, '{UNRECOGNISED_LICENSE}') AS license",
            "similarity",
            f"if({attrs_match} OR {attrs_conflict}, evidence, 0) AS evidence",
        )
    )


def _select_best_match(*columns: str) -> Column:
    """Aggregate to the `columns` of the match with the most evidence, so a full header outranks a line within it.

    "All rights reserved" often precedes a licence grant, so it ranks below any other match with non-zero evidence.
    """
    is_fallback = (F.col("license") == PROPRIETARY_LICENSE) | (F.col("evidence") == 0)
    sort_key = F.struct(
        is_fallback,
        -F.col("evidence"),
        F.col("license") == UNRECOGNISED_LICENSE,
        *columns,
    )
    return F.min_by(F.struct(*columns), sort_key)


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the nearest licence file's match as `inherited` for each `tree` and `directory` with one at or above it."""
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy("tree", F.col("directory").alias("ancestor"))
        .agg(_select_best_match("license", "similarity", "path").alias("inherited"))
    )
    ancestors_sql = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    ancestors = (
        files.select("tree", "directory")
        .distinct()
        .selectExpr("*", f"explode({ancestors_sql}) AS ancestor")
    )
    return (
        salted_join(
            ancestors, directory_licenses, ["tree", "ancestor"], spread="directory"
        )
        .groupBy("tree", "directory")
        .agg(F.expr("max_by(inherited, size(ancestor)) AS inherited"))
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.6
) -> DataFrame:
    """Detect the `license` of each row of `files`, which must have `doc_id`, `repository`, `path` and `text`.

    `origin` is `header`, `license_file`, `inherited` or `none`. `license_path` is the file containing the match,
    and `similarity` is its score. `own_licenses` lists all licences matched in the file itself. `templates` must
    have `license` and `text`, and defaults to `build_default_templates`. A licence file that matches no template is
    `NOASSERTION`, and files below it inherit that instead of a licence from a higher directory. A file is also
    `NOASSERTION`, rather than inheriting, if it names an unknown licence or an unknown version or variant of a
    known one, or if it contains only a negated grant.

    Notices are detected anywhere in a text of any length. The match with the most evidence is selected, with ties
    broken by identifier, except that "All rights reserved" ranks below any licence. A null or empty text can only
    inherit. A null path is treated as being in the root directory, and null repositories as one repository.
    Returns one row per input row, including duplicates and rows without an id, so empty input gives empty output.
    Other columns are ignored, regardless of their names.
    """
    templates = (
        build_default_templates(files.sparkSession) if templates is None else templates
    )
    path_parts = F.filter(
        F.split(F.coalesce("path", F.lit("")), r"[/\\]"),
        lambda part: ~part.isin("", "."),
    )
    scanned_files = materialize(
        files.select(
            "doc_id", "repository", "path", sanitize_text(), path_parts.alias("parts")
        )
        .withColumns(
            {
                "file": F.struct("doc_id", F.xxhash64("path", "text").alias("content")),
                "tree": null_safe_join_key("repository"),
                "directory": F.expr("slice(parts, 1, greatest(size(parts) - 1, 0))"),
                "is_license_file": F.coalesce(
                    F.try_element_at("parts", F.lit(-1)).rlike(LICENSE_FILE_PATTERN),
                    F.lit(False),
                ),
            }
        )
        .withColumn(
            "passages",
            _extract_candidate_passages(
                F.col("text"),
                F.col("is_license_file"),
                _build_template_boundaries(templates),
            ),
        )
        .drop("doc_id", "text", "parts")
    )

    # Deduplicate passages before matching, since millions of files can share the same notice.
    passages = scanned_files.selectExpr("file", "explode(passages) AS text").withColumn(
        "passage", F.unhex(F.md5("text"))
    )
    distinct_passages = materialize(passages.select("passage", "text").distinct())
    matches = match_templates(distinct_passages, templates).filter(
        F.col("similarity") >= min_similarity
    )
    grants = distinct_passages.filter(F.col("text").rlike(_GRANT_PATTERN)).selectExpr(
        "passage",
        f"'{UNRECOGNISED_LICENSE}' AS license",
        "double(null) AS similarity",
        "0D AS evidence",
    )
    file_matches = (
        lookup_join(
            passages, LookupTable(matches.unionByName(grants)), "passage", spread="file"
        )
        .groupBy("file")
        .agg(
            _select_best_match("license", "similarity", "evidence").alias("best"),
            F.array_remove(
                F.sort_array(F.collect_set("license")), UNRECOGNISED_LICENSE
            ).alias("own_licenses"),
        )
        .select("file", "best.*", "own_licenses")
    )
    classified_files = materialize(
        scanned_files.drop("passages")
        .join(file_matches, "file", "left")
        .withColumn(
            "license",
            F.coalesce(
                "license", F.when(F.col("is_license_file"), UNRECOGNISED_LICENSE)
            ),
        )
        .fillna(0, "evidence")
    )
    return salted_join(
        classified_files,
        _find_nearest_license_files(classified_files),
        ["tree", "directory"],
        "left",
        "file",
    ).selectExpr(
        "file.doc_id",
        "repository",
        "path",
        "coalesce(license, inherited.license) AS license",
        """CASE WHEN is_license_file THEN 'license_file' WHEN license IS NOT NULL THEN 'header'
                WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
        "if(license IS NULL, inherited.path, path) AS license_path",
        "if(license IS NULL, inherited.similarity, similarity) AS similarity",
        "coalesce(own_licenses, array()) AS own_licenses",
    )
