"""Secret scanning for text, with a random forest to filter out false positives.

Broad regexes extract candidates. A random forest trained on manually labelled findings scores each
candidate by its length, character transitions, dictionary coverage, path and surrounding words. The
forest is compiled into a column expression, so a scan runs entirely in Spark SQL.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from string import ascii_lowercase, digits

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from searchrank.cluster import new_folder
from searchrank.functions.fragments import evaluate_once, text
from searchrank.llm.frames import get_other_columns, store

# Matches private keys, JWTs, quoted values, unquoted values, and long runs of token characters.
CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?:"
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{11,31}-----"
    r"|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
    r"""|(?=[^\s"']{8})(?:"""
    r"""(?<=[=:] ?["'])(?![a-z+]{2,20}://)[^\s"']++"""
    r"""|(?<=[=:] ?)(?!/|[a-z+]{2,20}://)[^\s"'@&,;]{8,}+"""
    r"|[\w+/-]{16,}+={0,2}))"
)
CONTEXT_CHARS = 48

_SHORTEST_WORD, _LONGEST_WORD = 3, 8
_LEXICONS = {
    "credential": "auth|bearer|credential|key|passw|private|pwd|secret|token",
    "digest": r"checksum|commit|digest|etag|hash|integrity|md5|revision|sha-?\d|uuid|(\b|_)id\b",
    "placeholder": "change.?me|dummy|example|fake|placeholder|redacted|sample|your",
}
_PATH_PATTERNS = {
    "configuration": r"\.(env|ini|cfg|conf|properties|ya?ml|toml|tfvars|pem)$|config|secret|deploy",
    "illustration": r"test|spec|example|sample|fixture|docs?/|\.(md|rst)$",
    "generated": r"lock|\.sum$|\.min\.|vendor/|node_modules/|\.(svg|map|log)$",
}


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract candidate secrets from each ``text``.

    Returns ``doc_id``, ``start`` (a zero-based code point offset), ``value``, ``path``, and the
    ``before`` and ``after`` context, which stops at adjacent candidates. A null text yields no
    candidates, a null path becomes an empty string, and candidates from duplicate rows are
    deduplicated. Only the candidates are shuffled.
    """
    pattern = text(CANDIDATE_PATTERN)
    docs_with_path = docs.select(
        "doc_id", "text", F.coalesce(F.col(path_col), F.lit("")).alias("path")
    )
    matches_df = (
        docs_with_path.selectExpr(
            "*", f"{evaluate_once(f'regexp_extract_all(text, {pattern}, 0)')} AS found"
        )
        .filter("size(found) > 0")
        .selectExpr(
            "*",
            "xxhash64(text) AS version",
            f"{evaluate_once(f'split(text, {pattern})')} AS gaps",
        )
    )
    explode_expr = f"""inline(transform(found, (value, place) -> named_struct(
        'place', place,
        'value', value,
        'skipped', length(gaps[place]),
        'before', right(gaps[place], {CONTEXT_CHARS}),
        'after', left(gaps[place + 1], {CONTEXT_CHARS}))))"""
    candidates = matches_df.selectExpr(
        "doc_id", "path", "version", explode_expr
    ).distinct()
    doc_window = Window.partitionBy("doc_id", "path", "version").orderBy("place")
    end = F.sum(F.col("skipped") + F.length("value")).over(doc_window)
    start = (end - F.length("value")).alias("start")
    return candidates.select("doc_id", start, "value", "path", "before", "after")


def find_common_words(docs: DataFrame, max_words: int = 4000) -> tuple[str, ...]:
    """Return the ``max_words`` most frequent words of three to eight lowercase ASCII letters."""
    pattern = rf"(?<![\w+/])[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![\w+/])"
    words = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word")
    )
    top_words = (
        words.groupBy("word").count().orderBy(F.desc("count"), "word").take(max_words)
    )
    return tuple(row.word for row in top_words)


def _build_trie_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex for ``words``, structured as a prefix trie for speed."""
    branches = [
        re.escape(prefix) + _build_trie_pattern([word[1:] for word in group])
        for prefix, group in groupby(sorted(filter(None, words)), itemgetter(0))
    ]
    return f"(?:{'|'.join(branches)}){'?' * ('' in words)}" if branches else ""


def _build_feature_expressions(dictionary: Sequence[str]) -> dict[str, str]:
    """Return the SQL expression for each feature of a finding, keyed by feature name."""

    def match_ratio(pattern: str) -> str:
        return f"regexp_count(value, {text(pattern)}) / greatest(length(value), 1)"

    def has_match(expr: str, pattern: str) -> str:
        return f"int(lower({expr}) RLIKE {text(pattern)})"

    unmatched_length = f"length(regexp_replace(lower(value), {text(_build_trie_pattern(dictionary))}, ''))"
    alphabets = (ascii_lowercase, digits)
    sequential_pattern = "|".join(
        f"{a}(?={b})" for alphabet in alphabets for a, b in pairwise(alphabet)
    )
    line_prefix = r"substring_index(before, '\n', -1)"
    preceding_word = rf"regexp_extract({line_prefix}, {text(r'(\w+)\W*$')})"
    return {
        "length": "length(value)",
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "hexadecimal": match_ratio("[0-9A-Fa-f]"),
        "class_transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "repeating_transitions": match_ratio(r"(.)(?=\1)"),
        "rising_transitions": match_ratio(f"(?i){sequential_pattern}"),
        "dictionary_coverage": f"1 - {unmatched_length} / greatest(length(value), 1)",
        "placeholder_value": has_match("value", _LEXICONS["placeholder"]),
        "assigned": has_match("before", r"""[=:] ?["']?\z"""),
        "quoted": has_match("after", r"""\A["']"""),
        "before_host": has_match("after", r"\A@"),
        **{
            f"{kind}_path": has_match("path", pattern)
            for kind, pattern in _PATH_PATTERNS.items()
        },
        **{
            f"{kind}_name": has_match(preceding_word, pattern)
            for kind, pattern in _LEXICONS.items()
        },
        **{
            f"{kind}_before": has_match(line_prefix, pattern)
            for kind, pattern in _LEXICONS.items()
        },
        **{
            f"{kind}_after": has_match("after", pattern)
            for kind, pattern in _LEXICONS.items()
        },
    }


def extract_finding_features(
    findings: DataFrame, dictionary: Sequence[str]
) -> DataFrame:
    """Return each finding's features as doubles, with the input columns in a ``finding`` struct."""
    input_exprs = [
        f"coalesce({name}, '') AS {name}"
        for name in ("value", "path", "before", "after")
    ]
    features = ", ".join(
        f"'{name}', double({sql})"
        for name, sql in _build_feature_expressions(dictionary).items()
    )
    # A generator stops Spark from inlining the features into the many conditions that use them.
    generator_expr = f"inline(array(named_struct({features})))"
    return findings.selectExpr("struct(*) AS finding", *input_exprs).selectExpr(
        "finding", generator_expr
    )


@dataclass(frozen=True)
class SecretClassifier:
    """A word dictionary and a random forest, stored as one SQL expression per tree."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]


def _trees_as_sql(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    feature_cols: Sequence[str],
) -> tuple[str, ...]:
    """Compile each tree to nested CASE expressions that return the leaf's fraction of secrets."""
    forest.save(model_dir := new_folder(spark))
    node_rows = spark.read.parquet(f"{model_dir}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def compile_node(tree_id: int, node_id: int = 0) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / sum(node.impurityStats)}D"
        condition = f"{feature_cols[node.split.featureIndex]} <= {node.split.leftCategoriesOrThreshold[0]}D"
        left = compile_node(tree_id, node.leftChild)
        right = compile_node(tree_id, node.rightChild)
        return f"CASE WHEN {condition} THEN {left} ELSE {right} END"

    return tuple(compile_node(tree_id) for tree_id in range(forest.getNumTrees))


def fit_secret_classifier(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = 20_000,
    n_trees: int = 24,
    max_depth: int = 8,
    seed: int = 1,
) -> SecretClassifier:
    """Train a random forest on ``findings`` (value, path, before, after) labelled by ``is_secret``.

    Training uses at most ``max_examples`` distinct findings, sampled by hash. Rows with null labels
    are dropped, and other nulls are treated as empty strings. If the sample lacks either class, no
    candidate can be ruled out, so the returned model always predicts a probability of 1.
    """
    columns = ["value", "path", "before", "after", "is_secret"]
    labelled = findings.select(*columns).dropna(subset="is_secret").distinct()
    # The limit produces one sorted partition, so the model is independent of input partitioning.
    sample = labelled.orderBy(F.xxhash64(*columns, F.lit(seed))).limit(max_examples)
    features_df = extract_finding_features(sample, dictionary)
    feature_cols = features_df.columns[1:]
    examples = store(
        features_df.selectExpr("double(finding.is_secret) AS label", *feature_cols)
    )
    if examples.select("label").distinct().count() < 2:
        return SecretClassifier(tuple(dictionary), ("1D",))
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, seed=seed
    ).fit(vectors)
    return SecretClassifier(
        tuple(dictionary), _trees_as_sql(findings.sparkSession, forest, feature_cols)
    )


def score_findings(findings: DataFrame, model: SecretClassifier) -> DataFrame:
    """Add the ``probability`` that each finding is a real secret, averaged over the trees."""
    unscored_df = findings.select(*get_other_columns(findings, ["probability"]))
    sum_expr = (
        f"aggregate(array({', '.join(model.trees)}), 0d, (sum, tree) -> sum + tree)"
    )
    features_df = extract_finding_features(unscored_df, model.dictionary)
    probability = evaluate_once(f"{sum_expr} / {len(model.trees)}")
    return features_df.selectExpr("finding.*", f"{probability} AS probability")


def scan_secrets(
    docs: DataFrame,
    model: SecretClassifier,
    path_col: str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the candidates in ``docs`` that are classified as secrets, with values redacted.

    Each row has ``doc_id``, ``start``, ``length``, a ``hint`` of the first characters, a SHA-256
    ``fingerprint`` and a ``probability``. See :func:`find_candidates` for how nulls and duplicate
    rows are handled.
    """
    scored = score_findings(find_candidates(docs, path_col), model)
    return scored.filter(F.col("probability") >= min_probability).selectExpr(
        "doc_id",
        "start",
        "bigint(length(value)) AS length",
        "left(value, int(least(length(value) DIV 8, 4))) AS hint",
        "sha2(value, 256) AS fingerprint",
        "probability",
    )
