"""Finding credentials by their shape, and keys of unknown shape by how random they are.

Only built-in functions are used. Texts are read once, and only their matches are shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.llm.columns import let, matches, text_or_empty
from ringledger.llm.randomness import select_significant_tests, with_randomness_tests
from ringledger.llm.tables import keyed, stored

# The shapes that are secrets without any test. Findings with the same start come in this order.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
RANDOM_KIND = "random"
_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]
_MIN_ASSIGNED_LENGTH = 6
_TOKEN_SYMBOL = "[A-Za-z0-9+/_-]"
_WORD_OR_NUMBER = "^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)$"


def find_secrets(
    docs: DataFrame,
    min_length: int = 16,
    false_discovery_rate: float = 0.01,
    min_p_random: float = 1e-4,
) -> DataFrame:
    """Each row's ``doc_id`` and ``findings``, by start and then by kind. No secret is returned.

    A finding has the code points ``start`` and ``stop`` of a whole match, and a ``kind``: one of
    `SHAPES`, or ``random`` with its ``encoding`` and ``p_value``. Every token of ``min_length``
    symbols that is neither a plain word nor a number takes the `randomness` battery. It is
    reported if it is a discovery among all the corpus's tokens of its encoding and of a similar
    length, passes as random at ``min_p_random``, and does not lie inside another finding.

    A null text has no findings. Repeated rows each get theirs.
    """
    if min_length < 3:
        raise ValueError("tokens need three symbols to be tested")
    rows = keyed(docs)
    located = stored(_find_matches(rows, min_length), "secret-matches")
    shaped = located.filter(F.col("kind") != RANDOM_KIND).drop("token")
    tokens = located.filter(F.col("kind") == RANDOM_KIND)
    tested = stored(with_randomness_tests(tokens).drop("token"), "tests")
    banded = tested.filter("encoding IS NOT NULL").withColumn(
        "length_band", F.floor(2 * F.log2(F.col("stop") - F.col("start")))
    )
    random = select_significant_tests(
        banded, "p_ordinary", ["encoding", "length_band"], false_discovery_rate
    )
    found = shaped.unionByName(random.filter(F.col("p_random") >= min_p_random), True)
    findings = _collect_findings(found)
    none = F.array().cast(findings.schema["findings"].dataType)
    return rows.join(findings, "row_key", "left").select(
        "doc_id", F.coalesce("findings", none).alias("findings")
    )


def _find_matches(rows: DataFrame, min_length: int) -> DataFrame:
    """Every match with its place, which is the sum of the matches and gaps up to it."""
    text = text_or_empty()

    def steps(kind: str, pattern: str) -> Column:
        def step(token: Column, gap: Column) -> Column:
            advance = (F.length(gap) + F.length(token)).alias("advance")
            return F.struct(F.lit(kind).alias("kind"), token.alias("token"), advance)

        def with_gaps(tokens: Column) -> Column:
            gaps = F.slice(F.split(text, pattern), 1, F.size(tokens))
            return F.zip_with(
                tokens, F.when(F.size(tokens) > 0, gaps).otherwise(tokens), step
            )

        return let(matches(text, pattern), with_gaps)

    patterns = SECRET_PATTERNS | {
        RANDOM_KIND: f"(?<!{_TOKEN_SYMBOL}){_TOKEN_SYMBOL}{{{min_length},}}"
    }
    all_steps = F.concat(*(steps(kind, pattern) for kind, pattern in patterns.items()))
    token, kind = F.col("token"), F.col("kind")
    stop = F.sum("advance").over(Window.partitionBy("row_key", "kind").orderBy("pos"))
    return (
        rows.select("row_key", F.posexplode(all_steps))
        .select("row_key", "pos", "col.*")
        .withColumn("stop", stop)
        .filter(
            F.when(kind == RANDOM_KIND, ~token.rlike(_WORD_OR_NUMBER))
            .when(kind == "assign", _assigned_length(token) >= _MIN_ASSIGNED_LENGTH)
            .otherwise(True)
        )
        .selectExpr("row_key", "kind", "stop - length(token) AS start", "stop", "token")
    )


def _assigned_length(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, SECRET_PATTERNS["assign"], 2))


def _collect_findings(found: DataFrame) -> DataFrame:
    """Each document's findings in order, without the random ones that a shape already covers."""
    rank = F.array_position(F.lit(_KINDS), F.col("kind")).alias("rank")
    earlier = Window.partitionBy("row_key").orderBy("start", rank)
    reach = F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    finding = F.struct(
        "kind", "start", "stop", "encoding", F.col("p_ordinary").alias("p_value")
    )
    ordered = F.sort_array(
        F.collect_list(F.struct("start", rank, finding.alias("finding")))
    )
    return (
        found.withColumn("reach", F.coalesce(reach, F.lit(0)))
        .filter((F.col("kind") != RANDOM_KIND) | (F.col("stop") > F.col("reach")))
        .groupBy("row_key")
        .agg(ordered.finding.alias("findings"))
    )
