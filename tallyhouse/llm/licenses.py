"""License detection for every file in a directory tree, using only built-in Spark functions.

Passages of each text are matched against templates by cosine similarity of sparse TF-IDF vectors over words and
bigrams. Terms used by fewer licenses get higher weights, so a license name outweighs the surrounding boilerplate,
and a file's score does not depend on the other files scanned. Unmatched files inherit their directory's license.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.top import first_n_per_group
from tallyhouse.workspace import materialize, temporary_folder

MIN_SIMILARITY = 0.6
UNRECOGNIZED = "NOASSERTION"

_DECIMALS = 9

# Adjacent paragraphs are also matched as one passage if each has at least this fraction of its bigrams in templates.
_QUOTED_SHARE = 0.25

# Matches names such as LICENSE, MIT-LICENSE.txt, LICENSE.BSD or COPYING-GPL-2.0, but not license.py or license_check.py.
_LICENSE_FAMILY_PATTERN = r"(?:apache|bsd|mit|isc|[al]?gpl|mpl|cc0|lesser|lib)[\w-]*?"
_LICENSE_FILE_PATTERN = (
    rf"(?i)^(?:{_LICENSE_FAMILY_PATTERN}[-_.])?(?:(?:un)?licen[sc]e|copying|copyright)"
    rf"(?:[-_\d][\w-]*|\.{_LICENSE_FAMILY_PATTERN})?(?:\.\d[\w-]*)*(?:\.(?:txt|md|rst))?$"
)

# Prefixes that start or continue a comment in common programming and markup languages.
_COMMENT_PREFIX_PATTERN = r"(?:#|//|/?\*|--|;|%|<!--)"
_COMMENT_HEADER_PATTERN = rf"(?m)(?:^[ \t]*+{_COMMENT_PREFIX_PATTERN}[^\n]*+\n?)++"
# Block comments and docstrings. Each style is matched separately so an unclosed delimiter cannot mask other styles.
_BLOCK_COMMENT_DELIMITERS = [
    ("/*", "*/"),
    ("<!--", "-->"),
    ('"""', '"""'),
    ("'''", "'''"),
    ("(*", "*)"),
    ("{-", "-}"),
]
_BLOCK_COMMENT_PATTERNS = [
    rf"(?s){re.escape(opening)}.*?(?:{re.escape(closing)}|\z)"
    for opening, closing in _BLOCK_COMMENT_DELIMITERS
]
# A horizontal rule after a blank line. A rule directly below text is a heading underline, not a section break.
_SECTION_BREAK_PATTERN = r"\n[ \t\r]*+\n[ \t]*+[-=_*]{3,}+[ \t\r]*+\n"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"[.!?]\s"
_WORD_PATTERN = r"\d++(?:\.\d++)*+|\p{L}[\p{L}\d]*+"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the license of each file.

    Returns each row's ``doc_id`` and ``path`` with its ``license``, ``similarity``, ``origin`` and ``found_in``.

    Templates are matched against the full text and its comment headers, block comments, docstrings, paragraphs,
    runs of license-like paragraphs, lines and sentences (including line-wrapped ones). ``origin`` is 'own' for a
    match in the file itself, or otherwise 'inherited' if the license comes from the nearest license file in the
    file's directory or an ancestor. A license file that matches no template yields NOASSERTION and still overrides
    those higher in the tree. If no license is found, all four result columns are null.

    Any license takes precedence over a bare "All rights reserved". Otherwise the highest similarity wins, with ties
    broken by passage order within a file and by license name among a directory's license files. If horizontal rules
    divide a license file, the first section with a license is used, since later sections cover bundled works.

    A null or empty text has no direct match. A file with a null path neither inherits nor propagates a license,
    and empty path segments are ignored. Rows with the same id and path, including nulls, are treated as one file
    and get identical results. Other columns are ignored.
    """
    if invalid_templates := [
        license_id for license_id, text in templates if not re.search(r"[^\W_]", text)
    ]:
        raise ValueError(
            f"These templates have no word and could never match: {invalid_templates}"
        )
    spark = files.sparkSession
    with temporary_folder(spark, "licenses") as work_dir:
        template_terms = _build_template_index(spark, templates, work_dir)
        scanned = materialize(
            _extract_candidate_passages(
                files, _SimilarityPrefilter(template_terms.collect(), min_similarity)
            ),
            "files",
            work_dir,
        )
        sections = scanned.select(
            "file", F.posexplode("sections").alias("section", "passages")
        )
        passages = sections.select(
            "file", "section", F.posexplode("passages").alias("place", "passage")
        )
        matches = _find_best_matches(
            passages.select("passage").distinct(), template_terms
        )
        matches = matches.where(F.col("similarity") >= min_similarity)
        file_matches = skew_join(
            passages.select("file", "section", "place", _passage_id()),
            matches,
            ["passage_id"],
        )
        best_matches = first_n_per_group(
            file_matches,
            ["file"],
            [
                *_license_priority_order(),
                "section",
                F.col("similarity").desc(),
                "place",
            ],
        )

        classified = skew_join(
            scanned.drop("sections"),
            best_matches.select("file", "license", "similarity"),
            ["file"],
            "left",
        )
        detected_license = F.coalesce(
            "license", F.when(F.col("is_license_file"), UNRECOGNIZED)
        )
        classified = materialize(
            classified.withColumn("license", detected_license).drop("file"),
            "judged",
            work_dir,
        )
        return materialize(_inherit_directory_licenses(classified), "licenses")


class _SimilarityPrefilter:
    """Two cheap filters that never reject a passage whose cosine similarity to a template reaches ``min_similarity``.

    By the Cauchy-Schwarz inequality, cosine similarity is at most the norm of either unit vector over the shared terms.
    """

    def __init__(self, template_terms: Sequence[Row], min_similarity: float) -> None:
        self.terms = [row.term for row in template_terms]
        self._least = max(min_similarity - 10**-_DECIMALS, 0)
        # Upper bound on a template term's squared weight per occurrence, since (1 + ln n)^2 <= 4n / e.
        self._most_per_term = 4 / math.e * max(row.idf for row in template_terms) ** 2
        self._key_pattern = _build_terms_pattern(
            _select_key_terms(template_terms, self._least)
        )

    def has_key_term(self, text: Column) -> Column:
        """Check the template-side bound by requiring a key term. If a text fails, so do all of its passages."""
        return text.rlike(self._key_pattern)

    def is_known_enough(self, passage: Column) -> Column:
        """Check the passage-side bound, given that each out-of-vocabulary (OOV) term has a weight of at least 1."""

        def meets_bound(terms: Column, oov_terms: Column) -> Column:
            max_known_squared_norm = self._most_per_term * (
                F.size(terms) - F.size(oov_terms)
            )
            return max_known_squared_norm >= self._least**2 * (
                max_known_squared_norm + F.size(F.array_distinct(oov_terms))
            )

        def check_terms(terms: Column) -> Column:
            return _evaluate_once(
                F.filter(terms, lambda term: ~term.isin(self.terms)),
                partial(meets_bound, terms),
            )

        return _evaluate_once(
            _evaluate_once(_words(passage), _extract_terms), check_terms
        )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside higher-order array functions, Spark would otherwise re-evaluate it for every reference.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def _select_key_terms(template_terms: Sequence[Row], threshold: float) -> set[str]:
    """Select terms whose removal reduces the norm of every template's unit vector below ``threshold``.

    Any selection order is valid. Long words are preferred because they are rare and also cover their bigrams.
    """
    vectors, key_terms = defaultdict(dict), set()
    for row in template_terms:
        for posting in row.postings:
            vectors[posting.template][row.term] = posting.share
    for remaining in vectors.values():
        while remaining and math.hypot(*remaining.values()) >= threshold:
            *_, key_term = max(
                (len(term) > 4 and " " not in term, len(term) * weight, term)
                for term, weight in remaining.items()
            )
            key_terms.add(key_term)
            remaining = {
                term: weight
                for term, weight in remaining.items()
                if key_term not in (term, *term.split(" "))
            }
    return key_terms


def _build_terms_pattern(terms: set[str]) -> str:
    """Build a regex that matches any of ``terms``, grouped by first character to reduce backtracking."""
    suffixes_by_char = defaultdict(list)
    for term in sorted(terms):
        suffix_pattern = r"[^\p{L}\d]*+".join(map(re.escape, term[1:].split(" ")))
        suffixes_by_char[term[0]].append(
            suffix_pattern + (r"(?!\d)" if term[-1].isdecimal() else r"(?!\p{L})")
        )
    groups = "|".join(
        f"{first_char}(?:{'|'.join(suffixes)})"
        for first_char, suffixes in suffixes_by_char.items()
    )
    return rf"(?<![a-z])(?:{groups})"


def _extract_candidate_passages(
    files: DataFrame, prefilter: _SimilarityPrefilter
) -> DataFrame:
    """Replace each text with ``sections``, each an array of candidate passages, and extract each path's directory."""

    def split_and_flatten(texts: Column, separator: str) -> Column:
        return F.flatten(F.transform(texts, lambda text: F.split(text, separator)))

    def keep_if_license_like(paragraph: Column, bigrams: Column) -> Column:
        known_bigram_count = F.size(
            F.filter(bigrams, lambda bigram: bigram.isin(prefilter.terms))
        )
        single_line = F.regexp_replace(paragraph, r"\n|^$", " ")
        return F.when(
            known_bigram_count >= _QUOTED_SHARE * F.size(bigrams), single_line
        ).otherwise("")

    def merge_license_paragraphs(section: Column) -> Column:
        """Merge consecutive license-like paragraphs into passages, treating all other paragraphs as separators."""
        paragraphs = F.split(section, _PARAGRAPH_BREAK_PATTERN)
        license_lines = F.zip_with(
            paragraphs,
            F.transform(F.transform(paragraphs, _words), _pairs),
            keep_if_license_like,
        )
        return F.when(
            F.size(paragraphs) > 1, F.split(F.array_join(license_lines, "\n"), "\n\n+")
        ).otherwise(F.array())

    def extract_passages(section: Column) -> Column:
        comments = (
            F.regexp_extract_all(section, F.lit(pattern), 0)
            for pattern in (_COMMENT_HEADER_PATTERN, *_BLOCK_COMMENT_PATTERNS)
        )
        blocks = F.concat(F.array(section), *comments)
        segments = F.concat(
            split_and_flatten(blocks, _PARAGRAPH_BREAK_PATTERN), F.split(section, "\n")
        )
        segments = F.filter(F.array_distinct(segments), prefilter.has_key_term)
        with_sentences = _evaluate_once(
            segments,
            lambda texts: F.concat(
                texts, split_and_flatten(texts, _SENTENCE_BREAK_PATTERN)
            ),
        )
        passages = F.array_distinct(
            F.concat(blocks, merge_license_paragraphs(section), with_sentences)
        )
        return F.filter(
            F.filter(passages, prefilter.has_key_term), prefilter.is_known_enough
        )

    path_parts = F.array_remove(F.split("path", "/"), "")
    files = files.select(
        "doc_id",
        "path",
        F.struct(
            F.xxhash64("doc_id").alias("id_hash"), F.xxhash64("path").alias("path_hash")
        ).alias("file"),
        F.slice(
            path_parts, 1, F.greatest(F.array_size(path_parts) - 1, F.lit(0))
        ).alias("directory"),
        F.coalesce(
            F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
            F.lit(False),
        ).alias("is_license_file"),
        F.lower(sanitize_text()).alias("text"),
    )
    sections = F.when(
        F.col("is_license_file"), F.split("text", _SECTION_BREAK_PATTERN)
    ).otherwise(F.array("text"))
    sections = F.when(
        prefilter.has_key_term(F.col("text")), F.transform(sections, extract_passages)
    )
    return files.withColumn("sections", sections).drop("text")


def _passage_id() -> Column:
    return F.unhex(F.md5("passage")).alias("passage_id")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _pairs(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.array_compact(
        F.zip_with(
            words,
            next_words,
            lambda word, next_word: F.concat(word, F.lit(" "), next_word),
        )
    )


def _extract_terms(words: Column) -> Column:
    return F.concat(words, _pairs(words))


def _compute_term_frequencies(df: DataFrame, text: Column, *keys: str) -> DataFrame:
    """Return one row per text and ``term`` (word or bigram), with a sublinear ``frequency`` of 1 + ln(count)."""
    words = df.select(*keys, _words(text).alias("words"))
    terms = words.repartition(*keys).select(
        *keys, F.explode(_extract_terms(F.col("words"))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg(
        (1 + F.log(F.count("*"))).alias("frequency")
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], work_dir: str
) -> DataFrame:
    """Build an inverted index of each ``term`` with its ``idf`` and ``postings`` (L2-normalized weight per template).

    IDF is scaled so that an out-of-vocabulary term has an IDF of 1. The index size is bounded by the templates.
    """
    license_ids, texts = zip(*templates)
    templates_df = spark.createDataFrame(
        pa.table(
            {
                "template": range(len(license_ids)),
                "license": license_ids,
                "wording": texts,
            }
        )
    )
    terms = _compute_term_frequencies(
        templates_df, F.lower("wording"), "template", "license"
    )
    document_frequency = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    smoothed_total = F.lit(len(set(license_ids)) + 1)
    terms = terms.withColumn(
        "idf",
        (1 + F.log(smoothed_total / (document_frequency + 1)))
        / (1 + F.log(smoothed_total)),
    )
    weight = F.col("frequency") * F.col("idf")
    terms = terms.withColumn(
        "share", weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    )
    postings = F.collect_list(F.struct("template", "license", "share")).alias(
        "postings"
    )
    return materialize(
        terms.groupBy("term", "idf").agg(postings), "templates", work_dir
    )


def _find_best_matches(passages: DataFrame, template_terms: DataFrame) -> DataFrame:
    """Return the ``license`` of the most similar template for each passage that shares a term with any template."""
    terms = _compute_term_frequencies(
        passages.select(_passage_id(), "passage"), F.col("passage"), "passage_id"
    )
    terms = terms.join(F.broadcast(template_terms), "term", "left")
    weight = F.col("frequency") * F.coalesce("idf", F.lit(1.0))
    terms = terms.withColumn(
        "weight",
        weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("passage_id"))),
    )
    grouped_weights = terms.select(
        "passage_id", "weight", F.inline("postings")
    ).groupBy("passage_id", "template", "license")
    similarities = grouped_weights.agg(
        F.round(F.sum(F.col("weight") * F.col("share")), _DECIMALS).alias("similarity")
    )
    return first_n_per_group(
        similarities, ["passage_id"], [F.col("similarity").desc(), "license"]
    )


def _license_priority_order() -> list[Column]:
    return [F.col("license") == UNRECOGNIZED, F.col("license") == ALL_RIGHTS_RESERVED]


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Assign each unmatched file the license of its nearest enclosing directory that has a license file."""
    license_match = F.struct("license", "similarity", F.col("path").alias("found_in"))
    priority_order = [
        *_license_priority_order(),
        F.col("similarity").desc(),
        "license",
        "path",
    ]
    directory_licenses = first_n_per_group(
        files.where("is_license_file"), ["directory"], priority_order
    )
    directory_licenses = directory_licenses.select(
        F.col("directory").alias("ancestor"), license_match.alias("inherited")
    )

    directories = (
        files.where(F.col("license").isNull() & F.col("directory").isNotNull())
        .select("directory")
        .distinct()
    )
    depths = directories.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size("directory")))
    )
    ancestor_licenses = skew_join(
        depths.withColumn("ancestor", F.slice("directory", 1, F.col("depth"))),
        directory_licenses,
        ["ancestor"],
    )
    nearest_licenses = first_n_per_group(
        ancestor_licenses, ["directory"], [F.col("depth").desc()]
    ).select("directory", "inherited")

    has_own_license = F.col("license").isNotNull()
    resolved_match = F.when(has_own_license, license_match).otherwise(
        F.col("inherited")
    )
    return skew_join(files, nearest_licenses, ["directory"], "left").select(
        "doc_id",
        "path",
        resolved_match["license"].alias("license"),
        resolved_match["similarity"].alias("similarity"),
        F.when(has_own_license, "own")
        .when(F.col("inherited").isNotNull(), "inherited")
        .alias("origin"),
        resolved_match["found_in"].alias("found_in"),
    )
