"""Detect the license of every file in a directory tree, using only built-in Spark functions.

A file's *notices* are the complete paragraphs, comment blocks and statements that contain licensing keywords, anywhere
in the file. A license file is matched on its full text, falling back to the concatenation of those statements.
Each distinct notice becomes a sparse TF-IDF vector of unigrams and bigrams. A join on terms gives its cosine similarity
to every template that shares a term, and the best match is kept for each file. A similar template is accepted only if
its identifier matches the notice and no other license is about as similar. A file without its own license inherits
from the license file in the nearest enclosing folder, found by joining on the folders' ancestor paths.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from depotlens.llm.columns import evaluate_once, text_or_empty
from depotlens.llm.license_templates import (
    DECLARATION_PATTERN,
    ALL_RIGHTS_RESERVED,
    UNIDENTIFIED,
    all_templates,
)
from depotlens.llm.tables import parameter_table
from depotlens.operators.frames import materialize, with_computed
from depotlens.operators.joins import join_lookup

# Uppercase names may have any suffix, as in LICENSE.MIT. Otherwise extensions are restricted to exclude source files.
LICENSE_FILE_NAME = (
    r"(^|/)([\w.+-]+[-_])?(((UN)?LICEN[CS]E|COPYING)[0-9]?([-_.][\w.+-]*)?"
    r"|(?i:((un)?licen[cs]e|copying)([-_][\w+-]*(\.[0-9]+)*)?(\.(txt|md|rst|lesser|lib|mit|bsd|l?gpl|apache))*))$"
)
# Substrings that mark a passage as a license notice.
HEADER_KEYWORDS = "licen,copyright,rights reserved,public domain,distribut,permission,warrant,software".split(
    ","
)
KEYWORD_PATTERN = "|".join(HEADER_KEYWORDS)
# Matches adjacent block comments, consecutive line comments, or a paragraph.
# Possessive quantifiers avoid a stack overflow on long blocks.
BLOCK_PATTERN = (
    r"(?md)^(?:(?:\h*+(?:/\*(?s:.*?)(?:\*/|\z)|<!--(?s:.*?)(?:-->|\z)).*+\n?)++"
    r"|\h*+(//|#|--|;|%).*+(?:\n\h*+\1.*+)*+"
    r"|(?:\h*+(?!/\*|<!--|//|#|--|;|%)\S.*+\n?)++)"
)
WORDLESS_LINE = r"\n[^\p{L}\p{N}\n]*+\n"
STATEMENT_END = r"(?<=[.!?])[^\p{L}\p{N},\n]{0,80}+\n(?![^\p{L}\p{N}\n]*+[0-9]+\.[0-9])"


def built_in_templates(spark: SparkSession) -> DataFrame:
    """Return ``(license, text, identifier)`` for the built-in notices, SPDX tags and full texts."""
    return parameter_table(
        spark, all_templates(), "license string, text string, identifier string"
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_cosine: float = 0.5,
    min_margin: float = 0.03,
) -> DataFrame:
    """Return ``(doc_id, path, license, cosine, basis, license_path)`` for each ``(doc_id, path, text)`` row.

    ``basis`` is ``header``, ``license_file``, ``inherited`` or ``none``, and ``license_path`` is the file that declares
    the license. Templates have ``license``, ``text`` and an optional ``identifier`` column, like the built-in ones.

    ``NOASSERTION`` prevents a file or folder from inheriting a more permissive license from an ancestor. It is assigned
    to license files that match no template, to notices that declare or resemble a license but cannot be identified,
    and to notices whose top two licenses tie or score within ``min_margin``. If a folder has several license files,
    the best match is used, with ties broken by path. Null or empty text has no notices, and a file without a path takes
    no part in inheritance. Texts are never truncated, duplicate rows each get a result, extra columns are ignored,
    and empty input returns no rows.
    """
    templates = (
        built_in_templates(files.sparkSession) if templates is None else templates
    )
    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_NAME), lit(False))
    notices = evaluate_once(
        lower(text_or_empty("text")),
        lambda text: _extract_notices(text, is_license_file),
    )
    scanned = with_computed(
        files.select("doc_id", "path", "text"), {"notices": notices}
    ).select(
        "doc_id",
        "path",
        regexp_replace(
            regexp_replace(concat(lit("/"), "path"), "/+", "/"), r"/[^/]*\z", ""
        ).alias("folder"),
        is_license_file.alias("is_license_file"),
        sha2(to_json("notices"), 256).alias("notices_key"),
        "notices",
    )
    scanned = materialize(scanned)
    matches = materialize(
        _find_best_matches(scanned, templates, min_cosine, min_margin)
    )

    matched = join_lookup(scanned.drop("notices"), matches, "notices_key", "left")
    license = coalesce("license", when(col("is_license_file"), UNIDENTIFIED))
    license_match = struct(
        (1 - zeroifnull("cosine")).alias("doubt"),
        "path",
        license.alias("license"),
        "cosine",
    )
    matched = matched.withColumn("own", when(license.isNotNull(), license_match)).drop(
        "notices_key", "license", "cosine"
    )
    folder_licenses = materialize(
        matched.filter("is_license_file")
        .groupBy("folder")
        .agg(F.min("own").alias("above"))
    )
    inherited = materialize(
        _resolve_inherited_licenses(
            scanned.select("folder").distinct(), folder_licenses
        )
    )

    resolved = join_lookup(matched, inherited, "folder", "left", census=scanned)
    effective_match = coalesce("own", "above")
    basis = (
        when(col("is_license_file"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("above").isNotNull(), "inherited")
        .otherwise("none")
    )
    output_columns = {
        "license": effective_match["license"],
        "cosine": effective_match["cosine"],
        "basis": basis,
        "license_path": effective_match["path"],
    }
    return resolved.select(
        "doc_id", "path", *[value.alias(name) for name, value in output_columns.items()]
    )


def _extract_notices(text: Column, is_license_file: Column) -> Column:
    """Extract notices from lowercased text in fallback tiers. A tier applies only if no earlier one matches a template.

    A statement is a line plus its continuation lines. If no period separates it from unrelated text, the later tiers
    isolate it by dropping first the lines before its first keyword, and then every line without a keyword.
    """

    def build_tiers(blocks: Column, statements: Column) -> Column:
        paragraphs = flatten(
            transform(
                blocks, lambda block: _filter_by_keyword(split(block, WORDLESS_LINE))
            )
        )
        trimmed_statements = transform(
            statements,
            lambda statement: regexp_extract(
                statement, f"(?md)^.*(?:{KEYWORD_PATTERN})(?s:.*)", 0
            ),
        )
        passages = array_distinct(
            concat(blocks, paragraphs, concat_passages(statements))
        )
        first_tier = when(is_license_file, array(_trim_newlines(text))).otherwise(
            passages
        )
        return array_distinct(
            array(
                first_tier,
                *map(
                    concat_passages,
                    [
                        statements,
                        trimmed_statements,
                        _filter_by_keyword(split(text, "\n")),
                    ],
                ),
            )
        )

    def concat_passages(passages: Column) -> Column:
        return array(array_join(passages, "\n"))

    blocks = _filter_by_keyword(
        transform(regexp_extract_all(text, lit(BLOCK_PATTERN), 0), _trim_newlines)
    )
    statements = _filter_by_keyword(split(text, STATEMENT_END))
    tiers = evaluate_once(
        blocks,
        lambda blocks_col: evaluate_once(
            statements, lambda statements_col: build_tiers(blocks_col, statements_col)
        ),
    )
    return (
        when(_has_keyword(text), tiers)
        .when(is_license_file, array(array(text)))
        .otherwise(array())
    )


def _trim_newlines(passage: Column) -> Column:
    return btrim(passage, lit("\n"))


def _has_keyword(passage: Column) -> Column:
    return exists(lit(HEADER_KEYWORDS), lambda keyword: passage.contains(keyword))


def _filter_by_keyword(passages: Column) -> Column:
    return F.filter(passages, _has_keyword)


def _find_best_matches(
    scanned: DataFrame, templates: DataFrame, min_cosine: float, min_margin: float
) -> DataFrame:
    """Return ``(notices_key, license, cosine)`` for the best match among each file's notices, if there is one."""
    tiers = scanned.select(
        "notices_key", posexplode("notices").alias("tier", "notices")
    )
    notices = tiers.withColumn("notice", explode("notices")).withColumn(
        "notice_key", sha2("notice", 256)
    )
    # Deduplicating on notice_key alone partitions by that key, so counting terms needs no further shuffle.
    distinct_notices = notices.select("notice_key", "notice").dropDuplicates(
        ["notice_key"]
    )
    candidates = materialize(
        _find_similar_templates(distinct_notices, templates, min_cosine)
    )
    is_declared = col("close").isNotNull() | col("notice").rlike(DECLARATION_PATTERN)
    scores = materialize(
        _identify_licenses(
            distinct_notices.join(candidates, "notice_key", "left").filter(is_declared),
            min_margin,
        )
    )
    scored = join_lookup(
        notices.select("notices_key", "tier", "notice_key"), scores, "notice_key"
    )
    # "All rights reserved" often precedes a license grant, so it applies only if the file has no other license.
    license = col("license")
    rank = struct(
        license == ALL_RIGHTS_RESERVED,
        license == UNIDENTIFIED,
        "tier",
        -col("cosine"),
        "license",
        "cosine",
    )
    best_matches = scored.groupBy("notices_key").agg(F.min(rank).alias("best"))
    return best_matches.select("notices_key", "best.license", "best.cosine")


def _identify_licenses(notices: DataFrame, min_margin: float) -> DataFrame:
    """Return ``(notice_key, license, cosine)`` for each notice, choosing among its candidate templates in ``close``."""

    def matches_identifier(template: Column) -> Column:
        pattern = replace(
            coalesce(template["identifier"], lit("")), lit(" "), lit(r"\W+")
        )
        return rlike(col("notice"), pattern)

    identifier_matches = with_computed(
        notices, {"named": F.filter("close", matches_identifier)}
    )
    best_match = get("named", 0)
    is_ambiguous = exists(
        "named",
        lambda candidate: (candidate["license"] != best_match["license"])
        & (candidate["cosine"] >= best_match["cosine"] - min_margin),
    )
    accepted_match = when(~is_ambiguous, best_match)
    return identifier_matches.select(
        "notice_key",
        coalesce(accepted_match["license"], lit(UNIDENTIFIED)).alias("license"),
        accepted_match["cosine"].alias("cosine"),
    )


def _term_weights(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """Return the keys, ``term`` and sublinear term frequency ``tf = 1 + log(count)`` for each term in each text."""

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    words = regexp_extract_all(
        lower(text_or_empty(text_col)), lit(r"[0-9]+\.[0-9]+|[\p{L}\p{N}]+"), 0
    )
    terms = texts.select(
        *keys, explode(evaluate_once(words, append_bigrams)).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _find_similar_templates(
    notices: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each ``notice_key`` with its similar templates in ``close``, as (cosine, license, identifier), best first.

    Document frequencies are computed over the templates, so licenses common in the corpus are not down-weighted.
    Out-of-vocabulary terms, such as an author's name, get the minimum IDF of 1.
    """
    identifier = (
        col("identifier")
        if "identifier" in templates.columns
        else lit(None).cast("string")
    )
    templates = templates.select(
        "license", "text", identifier.alias("identifier")
    ).dropna(subset=["license", "text"])
    templates = materialize(
        templates.distinct().withColumn(
            "template", xxhash64("license", "text", "identifier")
        )
    )
    postings = _term_weights(templates, ["template"], "text")
    idf = materialize(
        postings.groupBy("term").agg(
            (1 + log(templates.count() / count("*"))).alias("idf")
        )
    )
    postings = postings.join(idf, "term").withColumn("weight", col("tf") * col("idf"))
    template_norms = postings.groupBy("template").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    posting = struct("template", (col("weight") / col("length")).alias("unit"))
    inverted_index = (
        postings.join(template_norms, "template")
        .groupBy("term", "idf")
        .agg(collect_list(posting).alias("postings"))
    )

    terms = materialize(_term_weights(notices, ["notice_key"], "notice"))
    terms = join_lookup(terms, materialize(inverted_index), "term", "left")
    terms = terms.withColumn("weight", col("tf") * coalesce("idf", lit(1.0)))
    notice_norms = terms.groupBy("notice_key").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm")
    )
    dot_products = terms.select("notice_key", "weight", inline("postings")).groupBy(
        "notice_key", "template"
    )
    dot_products = dot_products.agg(
        F.sum(col("weight") * col("unit")).alias("product")
    ).join(notice_norms, "notice_key")
    similarities = dot_products.withColumn(
        "cosine", F.round(col("product") / col("norm"), 6)
    )
    candidates = join_lookup(
        similarities.filter(col("cosine") >= min_cosine),
        templates.drop("text"),
        "template",
    )
    sorted_candidates = sort_array(
        collect_list(struct("cosine", "license", "identifier")), asc=False
    )
    return candidates.groupBy("notice_key").agg(sorted_candidates.alias("close"))


def _resolve_inherited_licenses(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Return the license declared in each folder or its nearest licensed ancestor. The root is the empty path."""
    depth = explode(sequence(lit(1), size(split("folder", "/"))))
    ancestors = folders.withColumn("depth", depth).withColumn(
        "ancestor", expr("substring_index(folder, '/', depth)")
    )
    ancestor_licenses = join_lookup(
        ancestors, folder_licenses.withColumnRenamed("folder", "ancestor"), "ancestor"
    )
    return ancestor_licenses.groupBy("folder").agg(
        max_by("above", "depth").alias("above")
    )
