"""License detection for every file in a set of source trees, using only built-in Spark expressions and joins.

Headers and license files are matched against templates by cosine similarity of sparse TF-IDF vectors, with document
frequencies computed over all files. A file that declares no license inherits from the nearest license file in its
own or an ancestor directory.

Headers can appear anywhere in the text. A candidate is a sentence or line containing a license keyword, or a
surrounding paragraph or block of lines made up mostly of template vocabulary. Full license texts mention other
licenses, and license files append those of bundled code, so a license file's title takes precedence over its body.
Identical passage sets are deduplicated before scoring, and ancestors are resolved once per directory.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    broadcast,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from readloom.execution import stage
from readloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from readloom.llm.texts import let_bind, sanitize_text
from readloom.operators.skew import salted_join

MIN_SIMILARITY = 0.65
UNRECOGNISED = "NOASSERTION"
_TITLE_LINES = 3
_MIN_TITLE_SIMILARITY = 0.85
_TERM_PATTERN = r"[\p{L}\p{N}]+(?:\.\d+)?"
_LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain"
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.\d+)?)?(\.(txt|md|rst|lesser))?$"
)
_PASSAGE_DELIMITER = "\0"


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)


def _build_template_df(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    texts_by_license = {
        spdx_id: [*texts, f"SPDX-License-Identifier: {spdx_id}"]
        for spdx_id, texts in templates.items()
    }
    entries = explode(
        from_json(lit(json.dumps(texts_by_license)), "map<string, array<string>>")
    )
    return (
        spark.range(1)
        .select(entries)
        .selectExpr("key AS license", "posexplode(value) AS (wording, passage)")
    )


def _extract_headers(text: Column, vocabulary: list[str]) -> Column:
    def is_mostly_in_vocabulary(terms: Column) -> Column:
        return 2 * size(F.filter(terms, lambda term: term.isin(vocabulary))) >= size(
            terms
        )

    def split_blocks_and_paragraphs(joined: Column) -> Column:
        return concat(
            split(joined, _PASSAGE_DELIMITER),
            split(joined, rf"{_PASSAGE_DELIMITER}|\n[^\p{{L}}\p{{N}}\n]*\n"),
        )

    lines = transform(
        split(text, "\n"),
        lambda line: when(
            let_bind(_tokenize(line), is_mostly_in_vocabulary), line
        ).otherwise(_PASSAGE_DELIMITER),
    )
    passages = concat(
        let_bind(array_join(lines, "\n"), split_blocks_and_paragraphs),
        split(text, r"\n|\.\s"),
    )
    return when(
        text.rlike(_LICENSE_KEYWORD_PATTERN),
        F.filter(passages, lambda passage: passage.rlike(_LICENSE_KEYWORD_PATTERN)),
    ).otherwise(array())


def _extract_titles(text: Column) -> Column:
    """Return candidate titles: the text prefixes ending at the first, second and third line that contains words."""
    line_pattern = r"[^\p{L}\p{N}]*+[^\n]*+"
    return array_distinct(
        array(
            *(
                regexp_extract(text, rf"\A{line_pattern * (n + 1)}", 0)
                for n in range(_TITLE_LINES)
            )
        )
    )


def _extract_candidate_passages(files: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each file's directory and candidate passages (``n_titles`` titles first), with ``notice`` as their hash."""
    path_parts = expr(
        "filter(split(path, '/'), part -> part NOT IN ('', '.')) AS parts"
    )
    parsed_df = files.select(
        "doc_id", "path", sanitize_text().alias("text"), path_parts
    )
    parsed_df = parsed_df.withColumn(
        "governs",
        try_element_at("parts", lit(-1)).rlike(_LICENSE_FILE_PATTERN).eqNullSafe(True),
    )
    parsed_df = parsed_df.withColumn(
        "titles", when(col("governs"), _extract_titles(col("text"))).otherwise(array())
    )
    license_file_passages = expr("if(governs, array_append(titles, text), titles)")
    return parsed_df.select(
        "doc_id",
        "path",
        "governs",
        expr(
            "if(size(parts) > 0, array_join(slice(parts, 1, size(parts) - 1), '/'), NULL) AS directory"
        ),
        size("titles").alias("n_titles"),
        array_union(
            license_file_passages, _extract_headers(col("text"), vocabulary)
        ).alias("passages"),
    ).withColumn("notice", xxhash64("n_titles", "passages"))


def _count_terms(passages_df: DataFrame, keys: list[str]) -> DataFrame:
    return (
        passages_df.select(*keys, explode(_tokenize(col("passage"))).alias("term"))
        .groupBy(*keys, "term")
        .count()
    )


def _compute_idf(files: DataFrame, n_docs: int, terms_df: DataFrame) -> DataFrame:
    doc_freq_df = (
        files.select(explode(array_distinct(_tokenize(sanitize_text()))).alias("term"))
        .groupBy("term")
        .count()
    )
    return terms_df.join(doc_freq_df, "term", "left").selectExpr(
        "term", f"1 + ln({n_docs + 1} / (nvl(count, 0) + 1)) AS idf"
    )


def _normalized_tfidf(
    counts_df: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    weight = expr("(1 + ln(count)) * idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(*keys)))
    return counts_df.select(*keys, "term", (weight / norm).alias(output_col))


def _match_templates(
    files: DataFrame,
    candidates_df: DataFrame,
    templates_df: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Return ``(notice, license, similarity)`` for each notice with at least one passage that matches a template."""
    passage_keys = ["notice", "number", "is_title"]
    template_keys = ["license", "wording"]
    notices_df = (
        candidates_df.filter("size(passages) > 0")
        .select("notice", "n_titles", "passages")
        .distinct()
    )
    passages_df = notices_df.selectExpr(
        "notice", "n_titles", "posexplode(passages) AS (number, passage)"
    )
    passage_counts_df = stage(
        _count_terms(
            passages_df.withColumn("is_title", expr("number < n_titles")), passage_keys
        )
    )
    template_counts_df = _count_terms(templates_df, template_keys)
    terms_df = (
        passage_counts_df.select("term")
        .union(template_counts_df.select("term"))
        .distinct()
    )
    idf_df = stage(_compute_idf(files, candidates_df.count(), terms_df))
    # Safe to broadcast: the templates are passed as an argument, so their vectors do not grow with the corpus.
    template_vectors_df = broadcast(
        _normalized_tfidf(
            template_counts_df.join(idf_df, "term"), template_keys, "wanted"
        )
    )
    shared_terms_df = _normalized_tfidf(
        salted_join(passage_counts_df, idf_df, ["term"]), passage_keys, "held"
    ).join(template_vectors_df, "term")
    similarities_df = shared_terms_df.groupBy(*passage_keys, *template_keys).agg(
        expr("round(sum(held * wanted), 9) AS similarity"), expr("count(*) AS shared")
    )
    # Match each passage to its most similar template. Per file, prefer a close title match, then the passage with the
    # highest similarity-weighted term overlap. Any license grant takes precedence over "All rights reserved".
    reserved_expr = f"license = '{ALL_RIGHTS_RESERVED}' AS reserved"
    best_template = expr(
        f"min(struct({reserved_expr}, -similarity, license, similarity, shared)) AS hit"
    )
    sort_keys = f"hit.reserved, NOT is_title OR hit.similarity < {_MIN_TITLE_SIMILARITY}, -hit.similarity * hit.shared"
    best_passage = expr(f"min(struct({sort_keys}, hit.license, hit.similarity)) AS hit")
    matches_df = (
        similarities_df.filter(col("similarity") >= min_similarity)
        .groupBy(*passage_keys)
        .agg(best_template)
    )
    return (
        matches_df.groupBy("notice")
        .agg(best_passage)
        .select("notice", "hit.license", "hit.similarity")
    )


def _find_nearest_license_files(classified_df: DataFrame) -> DataFrame:
    """Return the nearest license file at or above each directory, as the struct column ``above``."""
    sort_keys = (
        f"license = '{UNRECOGNISED}', license = '{ALL_RIGHTS_RESERVED}', -similarity"
    )
    best_license_file = expr(
        f"min(struct({sort_keys}, license, path, similarity)) AS above"
    )
    license_files_df = (
        classified_df.filter("governs")
        .groupBy(col("directory").alias("ancestor"))
        .agg(best_license_file)
    )
    directories_df = classified_df.select("directory").dropna().distinct()
    ancestor_paths_expr = "transform(sequence(0, size(parts)), depth -> array_join(slice(parts, 1, depth), '/'))"
    ancestors_df = directories_df.withColumn(
        "parts", expr("array_remove(split(directory, '/'), '')")
    ).selectExpr("directory", f"posexplode({ancestor_paths_expr}) AS (depth, ancestor)")
    candidates_df = salted_join(stage(ancestors_df), license_files_df, ["ancestor"])
    return candidates_df.groupBy("directory").agg(expr("max_by(above, depth) AS above"))


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity`` and ``origin`` for each ``(doc_id, path, text)`` row.

    ``origin`` is ``header``, ``license_file`` or ``inherited``; the result columns are null if no license applies.
    A file's own declaration always takes precedence. The nearest ``license_file`` and its ``directory_license`` are
    also returned so that conflicts can be detected. A license file that matches no template, including a null or
    empty one, is reported as ``NOASSERTION`` and shadows license files in ancestor directories. Ties go to the
    name that sorts first. A file with a null or empty path inherits nothing. Duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    templates_df = _build_template_df(files.sparkSession, templates)
    vocabulary = [
        row[0]
        for row in templates_df.select(explode(_tokenize(col("passage"))))
        .distinct()
        .collect()
    ]
    candidates_df = stage(_extract_candidate_passages(files, vocabulary))
    matches_df = _match_templates(files, candidates_df, templates_df, min_similarity)
    classified_df = salted_join(
        candidates_df.drop("n_titles", "passages"), matches_df, ["notice"], "left"
    )
    classified_df = stage(
        classified_df.withColumn(
            "license", expr(f"nvl(license, if(governs, '{UNRECOGNISED}', NULL))")
        )
    )

    resolved_df = salted_join(
        classified_df, _find_nearest_license_files(classified_df), ["directory"], "left"
    )
    return resolved_df.selectExpr(
        "doc_id",
        "path",
        "coalesce(license, above.license) AS license",
        "if(license IS NULL, above.similarity, similarity) AS similarity",
        "CASE WHEN governs THEN 'license_file' WHEN license IS NOT NULL THEN 'header' "
        "WHEN above IS NOT NULL THEN 'inherited' END AS origin",
        "above.path AS license_file",
        "above.license AS directory_license",
    )
