"""Detect each file's licence from its own notice, falling back to the licence file in the nearest enclosing directory.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors, computed with a join on terms.
IDF comes from the templates, where it distinguishes between licences, so a file's result does not depend on the
rest of the corpus. Only built-in Spark expressions are used.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeknit.llm.documents import let, sanitized_text
from placeknit.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORDS,
    TEMPLATES,
)
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import scratch_table, stores_result

UNRECOGNISED = "NOASSERTION"

_LICENSE_WORD_PATTERN = "(?:UN)?(?:LICEN[CS]ES?|COPYING[23]?|COPYRIGHT)"
_QUALIFIED_NAME_PATTERN = (
    rf"^(?:[\w.+-]*[-_.])?{_LICENSE_WORD_PATTERN}(?:[-_.][\w.+-]*)?$"
)
_PLAIN_NAME_PATTERN = rf"(?i)^{_LICENSE_WORD_PATTERN}(?:\.(?:txt|md|rst|lesser|lib))?$"
# Source code, config, data and image extensions, which rule out a licence file.
_NON_LICENSE_EXTENSIONS = (
    "bat c cc cfg cjs class cmake cpp cs css csv dart ex gif go gradle groovy h hpp hs ini java jpg js json jsx kt lua "
    "m mjs php pl pm png properties proto ps1 py pyc pyi r rb rs scala sh sql svg swift toml ts tsx vue xml yaml yml"
)
# An explicit licence declaration, whether or not that licence has a template.
_DECLARATION_PATTERN = r"(?i)SPDX-License-Identifier:|\blicen[cs]ed under\b"
# A word, or a version number without its trailing ".0".
_TERM_PATTERN = r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0)?"
# A line break followed by a line that is blank or contains only comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#*/;!-]*\n"


@stores_result
def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    threshold: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``score``, ``origin`` and ``license_path`` for every input row.

    A notice is any line or paragraph, anywhere in ``text``, that contains one of the lower-case keywords in ``cues``.
    A licence file, such as ``LICENSE`` or ``COPYING``, is also matched on its full text, and a full-text match takes
    precedence over notice matches. The template with the highest cosine similarity at or above ``threshold``
    determines the licence; ties are broken alphabetically.

    Names such as ``LICENSE.MIT``, ``MIT-LICENSE`` or ``COPYING.LIB`` also count as licence files, unless they have a
    source code or data extension. Lower-case variants, such as ``driver_license.txt``, must also match a template.

    ``origin`` is ``notice`` or ``license_file`` if the licence comes from the file's own text, ``inherited`` if it
    comes from the licence file at ``license_path``, and null otherwise. An unmatched licence file, even an empty one,
    is ``NOASSERTION`` and overrides those in parent directories. A file that declares an unknown licence is also
    ``NOASSERTION``. An inherited licence overrides a standalone "All rights reserved". If a directory has several
    licence files, the best match is used.

    Files without a path inherit nothing. Null texts are treated as empty, texts are never truncated, and null or
    duplicate ids are passed through. Other columns are ignored, and empty input returns no rows.
    """
    extracted = scratch_table(_extract_notices(files, cues))
    notices = extracted.filter(F.size("notices") > 0).select(
        "notices_key", "is_license_file", "notices"
    )
    matches = _find_best_matches(
        notices.dropDuplicates(["notices_key"]), templates, threshold
    )
    has_license_match = F.coalesce(
        F.col("match.license") != ALL_RIGHTS_RESERVED, F.lit(False)
    )
    unrecognised = F.struct(
        F.lit(UNRECOGNISED).alias("license"), F.lit(0.0).alias("score")
    )
    declared_unknown, fallback = (
        F.when(condition, unrecognised)
        for condition in (F.col("declares") & ~has_license_match, F.col("is_certain"))
    )
    license_columns = {
        "own": F.coalesce(declared_unknown, "match", fallback),
        "is_license_file": F.col("is_certain")
        | F.col("is_license_file") & has_license_match,
    }
    classified = look_up(
        extracted.drop("notices"), matches, ["notices_key"], "left"
    ).withColumns(license_columns)
    classified = scratch_table(
        classified.select("doc_id", "path", "directory", *license_columns)
    )

    is_rights_reserved_only = (F.col("own.license") == ALL_RIGHTS_RESERVED) & ~F.col(
        "is_license_file"
    )
    prefer_inherited = is_rights_reserved_only & F.coalesce(
        ~F.col("above.license").isin(UNRECOGNISED, ALL_RIGHTS_RESERVED), F.lit(False)
    )
    has_own_license = F.col("own").isNotNull() & ~prefer_inherited
    origin = F.when(F.col("is_license_file"), "license_file").when(
        has_own_license, "notice"
    )
    return look_up(
        classified, _resolve_inherited_licenses(classified), ["directory"], "left"
    ).select(
        "doc_id",
        "path",
        F.when(has_own_license, F.col("own.license"))
        .otherwise(F.col("above.license"))
        .alias("license"),
        F.when(has_own_license, F.col("own.score"))
        .otherwise(F.col("above.score"))
        .alias("score"),
        origin.when(F.col("above").isNotNull(), "inherited").alias("origin"),
        F.when(has_own_license, F.col("path"))
        .otherwise(F.col("above.path"))
        .alias("license_path"),
    )


def _extract_notices(files: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Extract each file's ``directory`` (an array of path segments), ``is_license_file`` flag and ``notices``.

    A licence file's first notice is its full text. ``is_certain`` is true if the name alone identifies a licence file.
    """

    def contains_keyword(text: Column) -> Column:
        return let(
            F.lower(text),
            lambda lower_text: reduce(operator.or_, map(lower_text.contains, cues)),
        )

    text = F.col("text")
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    filename = F.coalesce(F.try_element_at("names", F.lit(-1)), F.lit(""))
    extension = F.lower(F.substring_index(filename, ".", -1))
    is_license_file = filename.rlike(
        f"(?i){_QUALIFIED_NAME_PATTERN}"
    ) & ~extension.isin(_NON_LICENSE_EXTENSIONS.split())
    candidates = F.filter(
        F.concat(F.split(text, "\n"), F.split(text, _PARAGRAPH_BREAK_PATTERN)),
        contains_keyword,
    )
    full_text = F.when(is_license_file, F.array(text)).otherwise(F.array())
    extracted = files.select(
        "doc_id", "path", sanitized_text(), path_parts.alias("names")
    ).select(
        "doc_id",
        "path",
        F.slice("names", 1, F.greatest(F.size("names") - 1, F.lit(0))).alias(
            "directory"
        ),
        is_license_file.alias("is_license_file"),
        (
            is_license_file
            & (
                filename.rlike(_QUALIFIED_NAME_PATTERN)
                | filename.rlike(_PLAIN_NAME_PATTERN)
            )
        ).alias("is_certain"),
        F.array_union(
            full_text, F.when(contains_keyword(text), candidates).otherwise(F.array())
        ).alias("notices"),
    )
    notices_key = F.unhex(
        F.sha2(F.to_json(F.struct("is_license_file", "notices")), 256)
    )
    return extracted.withColumns(
        {
            "notices_key": notices_key,
            "declares": F.exists("notices", lambda n: n.rlike(_DECLARATION_PATTERN)),
        }
    )


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    """Return one row per ``term`` in each ``text``, with the other columns and the sublinear term frequency ``tf``."""
    keys = texts.drop("text").columns
    terms = texts.select(
        *keys,
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN))).alias(
            "term"
        ),
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_vocabulary(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of the templates: ``term``, ``idf`` across licences and L2-normalised ``postings``."""
    template_rows = [
        F.struct(
            F.lit(name).alias("license"),
            F.lit(index).alias("wording"),
            F.lit(text).alias("text"),
        )
        for name, texts in templates.items()
        for index, text in enumerate(texts)
    ]
    terms = _compute_term_frequencies(
        spark.range(1, numPartitions=1).select(F.inline(F.array(*template_rows)))
    )
    n_licenses = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    terms = terms.withColumn("idf", 1 + F.log((1 + len(templates)) / (1 + n_licenses)))
    weight = F.col("tf") * F.col("idf")
    terms = terms.withColumn(
        "unit",
        weight
        / F.sqrt(F.sum(weight**2).over(Window.partitionBy("license", "wording"))),
    )
    return terms.groupBy("term", "idf").agg(
        F.collect_list(F.struct("license", "wording", "unit")).alias("postings")
    )


def _find_best_matches(
    files: DataFrame, templates: Mapping[str, Sequence[str]], threshold: float
) -> DataFrame:
    """Return the best template ``match`` for each ``notices_key``."""
    group_keys = ["notices_key", "notice", "is_whole"]
    texts = files.select(
        "notices_key",
        "is_license_file",
        F.posexplode("notices").alias("notice", "text"),
    )
    is_full_text = F.col("is_license_file") & (F.col("notice") == 0)
    terms = _compute_term_frequencies(
        texts.withColumn("is_whole", is_full_text).select(*group_keys, "text")
    )
    # Out-of-vocabulary terms get the maximum IDF. They add to a notice's norm but not to any dot product.
    weight = F.col("tf") * F.coalesce("idf", F.lit(1 + math.log(1 + len(templates))))
    known_term = F.when(
        F.col("postings").isNotNull(), F.struct(weight.alias("weight"), "postings")
    )
    vectors = look_up(
        terms, _build_vocabulary(files.sparkSession, templates), ["term"], "left"
    ).groupBy(*group_keys)
    vectors = vectors.agg(
        F.sqrt(F.sum(weight**2)).alias("length"),
        F.collect_list(known_term).alias("known"),
    )
    shared_terms = vectors.select(*group_keys, "length", F.inline("known")).select(
        "*", F.inline("postings")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    cosine = F.round(F.sum(F.col("weight") * F.col("unit") / F.col("length")), 9)
    scores = (
        shared_terms.groupBy(*group_keys, "license", "wording")
        .agg(cosine.alias("score"))
        .filter(F.col("score") >= threshold)
    )
    best_match = F.min_by(F.struct("license", "score"), _precedence(~F.col("is_whole")))
    return scores.groupBy("notices_key").agg(best_match.alias("match"))


def _precedence(*keys_before_score: Column) -> Column:
    name = F.col("license")
    return F.struct(
        name == UNRECOGNISED,
        name == ALL_RIGHTS_RESERVED,
        *keys_before_score,
        -F.col("score"),
        name,
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return each ``directory`` with its own or its nearest ancestor's licence file as ``above``.

    The join runs per directory rather than per file.
    """
    license_files = files.filter("is_license_file").select(
        F.col("directory").alias("ancestor"), "path", "own.*"
    )
    best_match = F.min_by(
        F.struct("license", "score", "path"), F.struct(_precedence(), "path")
    ).alias("above")
    directories = files.select("directory").dropna().distinct()
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    directory_ancestors = directories.withColumn("ancestor", F.explode(ancestors))
    candidates = look_up(
        directory_ancestors,
        license_files.groupBy("ancestor").agg(best_match),
        ["ancestor"],
    )
    return candidates.groupBy("directory").agg(
        F.max_by("above", F.size("ancestor")).alias("above")
    )
