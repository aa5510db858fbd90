"""Column expressions for detecting personally identifiable information (PII) in text.

Identifiers are matched by format. Person names are detected by a title, or by a listed given name
followed by a surname. Once a name is detected, each of its words matches anywhere in that document.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.llm.columns import matches


class PiiPattern(NamedTuple):
    """Regexes for a sensitive ``value`` and its non-sensitive prefix and suffix.

    If ``compact`` is set, whitespace and punctuation are ignored when comparing values.
    """

    value: str
    lead: str = ""
    trail: str = ""
    compact: bool = False


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
_GROUPED_PHONE = r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"

# If several patterns match at the same position, the first one listed takes precedence.
PII_PATTERNS = {
    "email": PiiPattern(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}",
        trail=r"\p{L}{2,24}",
    ),
    "credential": PiiPattern(
        r"[A-Za-z0-9+/_.=-]{5,}[A-Za-z0-9]",
        lead=rf"{_ASSIGNMENT}|AKIA(?=[A-Z0-9]{{16}})",
    ),
    "iban": PiiPattern(
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?",
        compact=True,
    ),
    "card": PiiPattern(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", compact=True
    ),
    "ip": PiiPattern(rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    "ssn": PiiPattern(r"\d{3}-\d{2}-\d{4}", compact=True),
    "phone": PiiPattern(
        rf"{_GROUPED_PHONE}|\d(?:[ .-]?\d){{6,11}}",
        lead=rf"\+(?:[17]|\d{{2,3}}?)[ .-]?|(?={_GROUPED_PHONE})",
        compact=True,
    ),
}
NAME = "name"
# The trail matches the gendered suffixes of Russian and Greek surnames.
_NAME_PATTERN = PiiPattern(
    r"\p{L}+?", trail="(?iu:(?:ов|ев|ин)а?|ский|ская|ος|ου|ης|η|ας)?"
)

# Common given names that are not also ordinary words, keyed by script and typical gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma
        Fatima Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie
        Mary Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Carlos Charles Daniel David Diego François George
        Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel
        Mohammed Pablo Paul Peter Pierre Rahul Richard Robert Stefan Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία".split(),
    ("Greek", "male"): "Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος Χρήστος".split(),
}
_TITLES = "Mr Mrs Ms Mx Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME_WORD = r"\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?"


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex matching all PII in ``text``, including the person names it contains."""
    title = rf"(?:{'|'.join(_TITLES)})\.?"
    name_tail = (
        rf"(?: \p{{Lu}}\.)?(?: (?:\p{{Lu}}')?{_NAME_WORD}(?:-{_NAME_WORD})?){{1,3}}"
    )
    name_head = rf"(?=\p{{Lu}}){_WORD_START}(?:{title}(?: {title})?|{_GIVEN_NAME})"
    full_names = matches(text, name_head + name_tail + _WORD_END)
    name_words = F.array_except(
        matches(F.array_join(full_names, " "), _NAME_WORD), F.lit(_TITLES)
    )
    id_regex = "|".join(
        f"(?:{lead})(?:{value}){trail}"
        for value, lead, trail, _ in PII_PATTERNS.values()
    )
    return F.concat(
        F.lit(f"{_WORD_START}(?:"),
        F.concat_ws(
            "|", F.lit(id_regex), F.flatten(F.transform(name_words, _case_variants))
        ),
        F.lit(f"){_WORD_END}"),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct with its ``kind``, ``lead``, ``value`` and ``trail``.

    The ``identity`` field is the normalized value, shared by all formatting variants.
    """

    def parse_as(kind: str, pattern: PiiPattern) -> Column:
        regex = rf"\A({pattern.lead})({pattern.value})({pattern.trail})\z"
        lead, value, trail = (
            F.regexp_extract(mention, regex, group) for group in (1, 2, 3)
        )
        fields = {
            "kind": F.lit(kind),
            "lead": lead,
            "value": value,
            "trail": trail,
            "compact": F.lit(pattern.compact),
            "identity": F.lower(
                F.regexp_replace(value, r"\W", "") if pattern.compact else value
            ),
        }
        struct = F.struct(*(column.alias(name) for name, column in fields.items()))
        return F.when(mention.rlike(regex), struct)

    patterns = [
        *PII_PATTERNS.items(),
        (NAME, PiiPattern(f"(?iu:{_GIVEN_NAME})")),
        (NAME, _NAME_PATTERN),
    ]
    return F.coalesce(*(parse_as(kind, pattern) for kind, pattern in patterns))


def _case_variants(word: Column) -> Column:
    return F.array(word, F.upper(word))
