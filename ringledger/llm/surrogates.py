"""Replacing personal data by keyed surrogates of the same type, with built-in functions only.

A surrogate is drawn from an HMAC of its entity, symbol by symbol from the same script and class.
Listed given names are permuted within their script and gender instead. Across the whole corpus,
an entity has one surrogate, no two entities share one, and no drawn surrogate is a real value.
"""

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.llm.columns import split_characters, let, matches, total
from ringledger.llm.personal_data import (
    GIVEN_NAMES,
    NAME,
    mention_pattern,
    parse_mention,
)
from ringledger.llm.tables import keyed, restored, stored, exclude_rows
from ringledger.operators.joins import lookup


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Classes of lower-case symbols, with the alphabets that replace them. The first that fits counts.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιοω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ب", "غ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsDevanagari}": _char_range("क", "ह"),
    r"\p{IsHiragana}": _char_range("か", "も"),
    r"\p{IsKatakana}": _char_range("カ", "モ"),
    r"\p{IsHangul}": _char_range("가", "히")[::28],
    r"\p{IsHan}": _char_range("一", "休"),
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# After so many collisions, a format counts as full, and each further attempt adds a symbol.
_FORMAT_PRESERVING_ATTEMPTS = 6


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Each row's ``doc_id``, its ``text`` with surrogates, and the ``kinds`` replaced, in order.

    A mention keeps its case, spacing and punctuation, its country code or top-level domain, and the
    gendered ending of a surname. Card numbers keep their first digit and their Luhn remainder, and
    IBANs get right check digits. A format is exceeded only when it has run out of free values.

    A text without personal data, null or empty ones included, comes back as it is. Repeated rows
    get the same text. Whoever can read the job's query plans can recompute the surrogates.
    """
    return _replace_mentions(keyed(docs), key).select("doc_id", "text", "kinds")


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """All rows and columns of ``docs``, with the texts of `replace_personal_data`."""
    return restored(_replace_mentions(keyed(docs), key), docs)


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a ``surrogate`` to each distinct ``kind`` and ``identity``.

    Entities claim their draws. A draw that is free goes to its first claimant; the rest draw again.
    """
    swaps = _build_name_mapping(key)
    swap = F.map_from_arrays(F.lit(list(swaps)), F.lit(list(swaps.values())))
    swapped = F.when(F.col("kind") == NAME, F.try_element_at(swap, "identity"))
    entities = stored(entities.distinct().withColumn("surrogate", swapped), "entities")
    settled = [entities.filter("surrogate IS NOT NULL")]
    waiting = entities.filter("surrogate IS NULL")
    for attempt in count():
        assigned = reduce(DataFrame.unionByName, settled)
        if waiting.isEmpty():
            return assigned
        real = entities.selectExpr("kind", "identity AS drawn")
        taken = real.union(assigned.select("kind", "surrogate"))
        claims = waiting.select(
            "kind", "identity", _generate_surrogate(key, attempt).alias("drawn")
        )
        is_free = (F.count("*") == F.count("identity")) & ~F.col("drawn").isin(*swaps)
        decided = stored(
            claims.unionByName(taken, allowMissingColumns=True)
            .groupBy("kind", "drawn")
            .agg(
                F.sort_array(F.collect_list("identity")).alias("claimants"),
                is_free.alias("free"),
            )
            .select("*", F.posexplode("claimants").alias("rank", "identity"))
            .selectExpr(
                "kind", "identity", "IF(free AND rank = 0, drawn, NULL) AS surrogate"
            ),
            "surrogates",
        )
        settled.append(decided.filter("surrogate IS NOT NULL"))
        waiting = decided.filter("surrogate IS NULL")


def _replace_mentions(rows: DataFrame, key: bytes) -> DataFrame:
    if not key:
        raise ValueError("surrogates need a key")
    text, pattern = F.col("text"), F.col("pattern")
    found = stored(
        rows.withColumn("pattern", mention_pattern(text))
        .filter(F.regexp_like(text, pattern))
        .withColumns(
            {"mentions": matches(text, pattern), "gaps": F.split(text, pattern)}
        )
        .drop("text", "pattern"),
        "personal-data",
    )
    listed = found.select("row_key", F.posexplode("mentions").alias("pos", "mention"))
    parts = F.inline(F.array(parse_mention(F.col("mention"))))
    mentions = stored(listed.select("row_key", "pos", parts), "mentions")
    surrogates = assign_surrogates(mentions.select("kind", "identity"), key)
    edit = F.struct("pos", "kind", _format_surrogate().alias("text"))
    edits = (
        lookup(mentions, surrogates, ["kind", "identity"])
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )
    edited = found.join(edits, "row_key").withColumns(
        {
            "text": _interleave(F.col("gaps"), F.col("edits.text")),
            "kinds": F.col("edits.kind"),
        }
    )
    untouched = exclude_rows(rows, found).withColumn(
        "kinds", F.array().cast("array<string>")
    )
    return untouched.unionByName(edited.select(*untouched.columns))


def _build_name_mapping(key: bytes) -> dict[str, str]:
    """Each listed name's successor in a keyed cycle through the names of its script and gender."""
    swaps = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        swaps.update(zip(cycle, cycle[1:] + cycle[:1]))
    return swaps


def hmac_sha256(key: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a text, in hexadecimal."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    first_digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, first_digest), 256)


def _generate_surrogate(key: bytes, attempt: int) -> Column:
    kind, identity = F.col("kind"), F.col("identity")
    extra = max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0)
    model = F.concat(
        F.repeat(F.regexp_extract(identity, r"[\p{L}\p{N}]", 0), extra), identity
    )
    is_hex = (kind == "credential") & identity.rlike("^[0-9a-f]+$")

    def draw(seed: Column) -> Column:
        def symbol(old: Column, place: Column) -> Column:
            hex_letters = F.when(is_hex & old.rlike("[a-f]"), "abcdef")
            classes = (
                F.when(old.rlike(fits), symbols) for fits, symbols in _ALPHABETS.items()
            )
            return let(
                F.coalesce(hex_letters, *classes, old),
                lambda options: F.substring(
                    options, _seeded_random_int(F.length(options), seed, place) + 1, 1
                ),
            )

        def made_valid(symbols: Column) -> Column:
            return (
                F.when(kind == "ip", _surrogate_ip_address(identity, seed))
                .when(kind == "card", _surrogate_card_number(identity, symbols))
                .when(kind == "iban", _surrogate_iban(identity, symbols))
                .otherwise(symbols)
            )

        symbols = F.array_join(F.transform(split_characters(model), symbol), "")
        return symbols if extra else let(symbols, made_valid)

    return let(
        hmac_sha256(key, F.concat_ws("\n", kind, identity, F.lit(str(attempt)))), draw
    )


def _seeded_random_int(limit: Column, seed: Column, place: Column) -> Column:
    return F.pmod(F.xxhash64(seed, place), limit).cast("int")


def _surrogate_ip_address(old: Column, seed: Column) -> Column:
    def octet(digits: Column, place: Column) -> Column:
        limits = F.lit([0, 10, 100, 255])
        least = limits[F.length(digits) - 1]
        beyond = limits[F.length(digits)]
        return (least + _seeded_random_int(beyond - least, seed, place)).cast("string")

    return F.array_join(F.transform(F.split(old, r"\."), octet), ".")


def _surrogate_card_number(old: Column, new: Column) -> Column:
    def luhn(number: Column) -> Column:
        def weighed(digit: Column, place: Column) -> Column:
            product = digit.cast("int") * (1 + place % 2)
            return F.when(product > 9, product - 9).otherwise(product)

        return total(F.transform(split_characters(F.reverse(number)), weighed))

    body = F.concat(F.left(old, F.lit(1)), F.substring(new, 2, F.length(new) - 2))
    return F.concat(
        body, F.pmod(luhn(old) - luhn(F.concat(body, F.lit("0"))), F.lit(10))
    )


def _surrogate_iban(old: Column, new: Column) -> Column:
    country = F.left(old, F.lit(2))
    account = F.substr(new, F.lit(5))
    numbers = F.transform(
        split_characters(F.concat(account, country)), lambda s: F.conv(s, 36, 10)
    )
    remainder = F.aggregate(
        numbers, F.lit(0), lambda rest, n: F.concat(rest, n).cast("int") % 97
    )
    return F.concat(
        country, F.lpad((98 - remainder * 100 % 97).cast("string"), 2, "0"), account
    )


def _format_surrogate() -> Column:
    """The surrogate in the layout and case of one mention."""
    value = F.col("value")
    surrogate = F.col("surrogate")

    def cased(old: Column, new: Column) -> Column:
        model = F.coalesce(old, F.right(value, F.lit(1)))
        return F.when(model != F.lower(model), F.upper(new)).otherwise(new)

    spread = _interleave(F.split(value, r"\w"), split_characters(surrogate))
    laid_out = F.when(F.col("compact"), spread).otherwise(surrogate)
    symbols = F.zip_with(split_characters(value), split_characters(laid_out), cased)
    return F.concat("lead", F.array_join(symbols, ""), "trail")


def _interleave(gaps: Column, fillings: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, fillings, lambda a, b: F.concat_ws("", a, b)), ""
    )
