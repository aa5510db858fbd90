"""Quality rules for documents, and verdicts on the hosts that they come from.

A host's failure rate says little while it has few documents. Rates are therefore shrunk towards a
beta prior that is fitted to all hosts by the method of moments. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.columns import (
    NOT_SPACE,
    let,
    matches,
    map_adjacent_pairs,
    text_or_empty,
    total,
)
from ringledger.llm.tables import stored
from ringledger.operators.joins import salted_lookup

_SYMBOLS = "#*$%&|<>"
# The prior weighs as much as a uniform one at least, and is finite even if all hosts are alike.
_PRIOR_STRENGTH_BOUNDS = 2.0, 1000.0


def evaluate_document_quality(
    docs: DataFrame,
    source: str = "source",
    min_words: int = 20,
    repeat_window: int = 8,
    max_repeat_percent: int = 30,
    max_symbol_percent: int = 10,
    max_dup_line_percent: int = 30,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Give each row its `measure_documents` figures, its ``failed_rules`` and its host's verdict.

    A document that is too short or too repetitive is ``base_failed``. Too many symbols or repeated
    lines count only against its host. A host whose shrunk ``host_rate`` of failing documents is
    above ``max_host_rate`` is ``host_rejected``. Documents with neither mark are ``kept``.

    A null text has no words, and fails. Rows without a source have no host and no rate, and are
    judged by their own text alone. Repeated rows count as often as they occur.
    """
    base_rules = {
        "too_short": f"n_words < {min_words}",
        "repetitive": f"100 * n_repeat_words > {max_repeat_percent} * n_words",
    }
    rules = base_rules | {
        "symbols": f"100 * n_symbols > {max_symbol_percent} * word_chars",
        "repeated_lines": f"100 * n_dup_lines > {max_dup_line_percent} * n_lines",
    }
    failed = F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items()))
    judged = stored(
        compute_document_metrics(docs, source, repeat_window), "measures"
    ).withColumns(
        {
            "base_failed": F.expr(" OR ".join(base_rules.values())),
            "failed_rules": F.array_compact(failed),
        }
    )
    rates = compute_host_failure_rates(judged).select(
        "host", "host_documents", "host_rate"
    )
    return (
        salted_lookup(judged, rates, ["host"], "left", row_id="doc_id")
        .withColumn(
            "host_rejected", (F.col("host_rate") > max_host_rate).eqNullSafe(True)
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )


def compute_document_metrics(
    docs: DataFrame, source: str = "source", repeat_window: int = 8
) -> DataFrame:
    """Each row's ``doc_id``, ``host`` and the counts that the rules look at.

    Words are separated by ASCII white space, and ``word_chars`` are their code points. ``n_lines``
    counts the lines with a word, and ``n_dup_lines`` those of them that equal an earlier one.
    ``n_repeat_words`` lie in a window of ``repeat_window`` words that the text has twice or more.
    """
    text = text_or_empty()
    parts = docs.select(
        "doc_id",
        extract_host(F.col(source)).alias("host"),
        matches(text, f"{NOT_SPACE}+").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words"), repeat_window),
    }
    return parts.select(
        "doc_id", "host", *(n.cast("long").alias(as_) for as_, n in counts.items())
    )


def extract_host(source: Column) -> Column:
    """The lower-case domain of a URL or bare name, without login, port and ``www.``, or null."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.nullif(F.regexp_extract(F.lower(F.trim(source)), pattern, 1), F.lit(""))


def compute_host_failure_rates(judged: DataFrame) -> DataFrame:
    """Each ``host`` with its documents, their failures, and the posterior mean ``host_rate``."""
    hosts = stored(
        judged.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("host_documents"),
            F.count_if(F.size("failed_rules") > 0).alias("host_failures"),
        ),
        "hosts",
    )
    alpha, beta = _fit_beta_prior(hosts)
    rate = (F.col("host_failures") + alpha) / (F.col("host_documents") + alpha + beta)
    return hosts.withColumn("host_rate", rate)


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Match the spread of the rates, less what chance explains. Large hosts have no extra say."""
    rate = F.col("host_failures") / F.col("host_documents")
    mean, spread, noise = hosts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("host_documents"))
    ).first()
    least, most = _PRIOR_STRENGTH_BOUNDS
    if mean is None:
        return least / 2, least / 2
    strength = most
    if 0 < mean < 1 and noise < 1:
        correlation = (spread / (mean * (1 - mean)) - noise) / (1 - noise)
        if correlation > 0:
            strength = min(max(1 / correlation - 1, least), most)
    return mean * strength, (1 - mean) * strength


def _count_repeated_words(words: Column, width: int) -> Column:
    def window_at(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, width))

    def covered(starts: Column) -> Column:
        return width + total(
            map_adjacent_pairs(starts, lambda a, b: F.least(b - a, F.lit(width)))
        )

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows, lambda w, i: F.struct(w.alias("words"), i.alias("start"))
        )
        starts = let(F.sort_array(placed), _duplicate_window_starts)
        has_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(has_repeat, let(starts, covered)).otherwise(0)

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - width + 1), window_at)
    return F.when(F.size(words) > width, let(windows, count)).otherwise(0)


def _duplicate_window_starts(ordered: Column) -> Column:
    def has_twin(window: Column, place: Column) -> Column:
        before = F.get(ordered, place - 1)
        after = F.get(ordered, place + 1)
        return (window.words == before.words) | (window.words == after.words)

    return F.sort_array(F.filter(ordered, has_twin).start)
