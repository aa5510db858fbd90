"""A battery of randomness tests for strings, and false-discovery control, in built-in functions.

A token is read in the smallest encoding whose alphabet holds it. Three statistics follow: the
chi-squared distance of its symbols from uniform, its runs of digits, capitals, small letters and
signs, and the correlation of each symbol with the next. They answer two questions:

- ``p_random``: could a uniform generator have written this? Counters and padding get small values.
- ``p_ordinary``: could an ordinary name or number look this random? Long keys get small values.
"""

import math
import re
import string
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.llm.columns import split_characters, let, map_adjacent_pairs, total

# Each encoding's alphabet, in the order of the symbols' values. Smaller alphabets come first.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"

# The model of ordinary strings. Two of their symbols are equal as often as two letters of prose, or
# twice as often as by chance. They change the kind of symbol half as often as random strings do.
_PROSE_COINCIDENCE = 0.06
_BASELINE_TRANSITION_RATE = 0.5
# The variance of a drawn symbol's own frequency, relative to its squared mean, as in prose.
_FREQUENCY_SPREAD = 0.25

_STEPS_PER_DECADE = 10
_MIN_P_VALUE = 1e-30


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add ``encoding``, the statistics and both p-values to rows with a ``token`` of 3+ symbols.

    All of them are null for a token that fits no alphabet.
    """
    token = F.col("token")
    alphabet = F.col("code.alphabet")
    fits = (
        F.when(
            token.rlike(rf"\A[{re.escape(symbols)}]+\z"), _encoding_stats(name, symbols)
        )
        for name, symbols in ALPHABETS.items()
    )
    n = F.length(token).cast("double")
    k = F.length(alphabet)
    counts = F.transform(
        split_characters(alphabet), lambda s: n - F.length(F.replace(token, s))
    )
    values = F.transform(
        split_characters(token), lambda s: F.position(s, alphabet) - (k + 1) / 2
    )
    products = let(
        values, lambda centred: map_adjacent_pairs(centred, lambda a, b: a * b)
    )
    measured = tokens.withColumn("code", F.coalesce(*fits)).withColumns(
        {
            "encoding": F.col("code.name"),
            "chi_squared": total(F.transform(counts, lambda c: c * c), "double") * k / n
            - n,
            "runs": F.when(k > 0, F.regexp_count(token, F.lit(_RUN_PATTERN))),
            "serial_correlation": total(products, "double")
            / (n - 1)
            / ((k * k - 1) / 12),
        }
    )
    p_values = {"p_random": _p_random(n, k), "p_ordinary": _p_ordinary(n, k)}
    if_encoded = {name: F.when(k > 0, p) for name, p in p_values.items()}
    return measured.withColumns(if_encoded).drop("code")


def select_significant_tests(
    tests: DataFrame, p_value: str, strata: Sequence[str], rate: float
) -> DataFrame:
    """The rows that the Benjamini-Hochberg procedure selects within each of a few ``strata``.

    P-values are raised to a logarithmic grid, which keeps the guarantee. A histogram of some
    hundred rows per stratum then stands in for sorting all tests.
    """
    step = F.floor(
        -F.log10(F.greatest(p_value, F.lit(_MIN_P_VALUE))) * _STEPS_PER_DECADE
    )
    stratum = Window.partitionBy(*strata)
    share = F.sum("count").over(stratum.orderBy(F.desc("step"))) / F.sum("count").over(
        stratum
    )
    cutoffs = (
        tests.groupBy(*strata, step.alias("step"))
        .count()
        .withColumn("share", share)
        .filter(
            F.pow(10.0, -F.col("step") / _STEPS_PER_DECADE) <= rate * F.col("share")
        )
        .groupBy(*strata)
        .agg(F.min("step").alias("cutoff"))
    )
    selected = tests.join(F.broadcast(cutoffs), list(strata)).filter(
        step >= F.col("cutoff")
    )
    return selected.select(*tests.columns)


def _encoding_stats(name: str, alphabet: str) -> Column:
    """An encoding, with the mean and variance per symbol of the changes of kind in random text."""
    kinds = groupby(alphabet, lambda s: (s.isdigit(), s.isupper(), s.islower()))
    shares = [len(list(symbols)) / len(alphabet) for _, symbols in kinds]
    two_alike, three_alike = (sum(share**power for share in shares) for power in (2, 3))
    fields = {
        "name": name,
        "alphabet": alphabet,
        "change": 1 - two_alike,
        "change_variance": two_alike + 2 * three_alike - 3 * two_alike**2,
    }
    return F.struct(*(F.lit(value).alias(field) for field, value in fields.items()))


def _p_random(n: Column, k: Column) -> Column:
    """Fisher's combination of the three tests, with chi-squared after Wilson and Hilferty."""
    spread = 2 / (9 * (k - 1))
    uneven = (F.cbrt(F.col("chi_squared") / (k - 1)) - 1 + spread) / F.sqrt(spread)
    surplus = F.col("runs") - 1 - (n - 1) * F.col("code.change")
    streaky = F.abs(surplus) / F.sqrt((n - 1) * F.col("code.change_variance"))
    correlated = F.abs("serial_correlation") * F.sqrt(n - 1)
    product = (
        _normal_upper_tail(uneven)
        * 2
        * _normal_upper_tail(streaky)
        * 2
        * _normal_upper_tail(correlated)
    )
    surprise = -F.log(F.greatest(product, F.lit(_MIN_P_VALUE)))
    return let(surprise, lambda s: F.exp(-s) * (1 + s + s * s / 2))


def _p_ordinary(n: Column, k: Column) -> Column:
    """Stouffer's combination of being more uniform, and having more runs, than ordinary strings."""
    pairs = n * (n - 1) / 2
    equal_pairs = ((F.col("chi_squared") + n) * n / k - n) / 2
    alike = F.greatest(F.lit(_PROSE_COINCIDENCE), 2 / k)
    variance = pairs * alike * (1 - alike + 2 * (n - 2) * _FREQUENCY_SPREAD * alike)
    even = (pairs * alike - equal_pairs) / F.sqrt(variance)
    change = _BASELINE_TRANSITION_RATE * F.col("code.change")
    varied = (F.col("runs") - 1 - (n - 1) * change) / F.sqrt(
        (n - 1) * change * (1 - change)
    )
    return _normal_upper_tail((even + varied) / math.sqrt(2))


def _normal_upper_tail(score: Column) -> Column:
    """The normal upper tail within 0.3% of its value, after Börjesson and Sundberg (1979)."""

    def tail(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        beyond = F.least(
            density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51)), F.lit(0.5)
        )
        return F.when(z >= 0, beyond).otherwise(1 - beyond)

    return let(score, tail)
